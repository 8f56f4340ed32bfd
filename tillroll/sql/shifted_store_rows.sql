-- Store rows loaded shifted from the old layout, per source file.
SELECT _source_file, count(*) AS rows,
  count_if(regexp_full_match(perimeter, '\d{4}-\d{2}-\d{2}-\d{2}\.\d{2}\.\d{2}\.\d{6}')) AS shifted_rows,
  coalesce(list_sort(list(DISTINCT perimeter) FILTER (WHERE regexp_full_match(perimeter, '\d{4}-\d{2}-\d{2}-\d{2}\.\d{2}\.\d{2}\.\d{6}')))[1:3], []) AS examples
FROM bronze_store GROUP BY _source_file
