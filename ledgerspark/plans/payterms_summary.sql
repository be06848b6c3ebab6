SELECT lower(regexp_replace(regexp_replace(payterms, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS payterms_key,
       count(*) AS sales, CAST(COALESCE(sum(qty), 0) AS BIGINT) AS units
FROM title_sales GROUP BY 1
