"""adpulse: Spark-native analytics for job-advert campaign traffic.

Tracking rows (bundles of impressions, clicks, applications and spend for one
publisher and one job) are enriched with four efficiency ratios, summarised by
campaign, publisher, industry, hour of day and ISO weekday, and folded into
running serving tables by checkpointed batches or Structured Streaming.
"""

__version__ = "0.1.0"
