-- Industry labels equal after trimming blanks and lower-casing, with several raw forms.
SELECT lower(trim(industry)) AS norm,
    list_sort(list_distinct(list(industry))) AS variants,
    CAST(count(*) AS BIGINT) AS n_rows
FROM tracking WHERE industry IS NOT NULL
GROUP BY lower(trim(industry))
HAVING count(DISTINCT industry) >= 2
