-- Silver store without the job clock: the latest-loaded row per (store_id),
-- ties broken by source file and then every other column, NULL lowest.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY store_id
    ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, channel_desc DESC NULLS LAST, channel_id DESC NULLS LAST, store_name DESC NULLS LAST, store_status DESC NULLS LAST, store_open_date DESC NULLS LAST, store_close_date DESC NULLS LAST, store_type DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST, country DESC NULLS LAST, district DESC NULLS LAST, region DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zipcode DESC NULLS LAST, location_type DESC NULLS LAST, climate DESC NULLS LAST, total_store_area DESC NULLS LAST, store_selling_area DESC NULLS LAST, traffic DESC NULLS LAST, like_store_id DESC NULLS LAST, store_tier_grade DESC NULLS LAST, comp_date DESC NULLS LAST, comp_status DESC NULLS LAST, perimeter DESC NULLS LAST, created_timestamp DESC NULLS LAST, updated_timestamp DESC NULLS LAST
  ) AS rn
  FROM bronze_store
)
SELECT
  channel_desc,
  channel_id,
  store_id,
  store_name,
  store_status,
  store_open_date,
  store_close_date,
  store_type,
  longitude,
  latitude,
  country,
  district,
  region,
  city,
  state,
  zipcode,
  location_type,
  climate,
  total_store_area,
  store_selling_area,
  traffic,
  like_store_id,
  store_tier_grade,
  comp_date,
  comp_status,
  perimeter,
  CASE WHEN regexp_full_match(created_timestamp, '\d{4}-\d{2}-\d{2}-\d{2}\.\d{2}\.\d{2}\.\d{6}')
       THEN try_strptime(created_timestamp, '%Y-%m-%d-%H.%M.%S.%f') END AS created_timestamp,
  CASE WHEN regexp_full_match(updated_timestamp, '\d{4}-\d{2}-\d{2}-\d{2}\.\d{2}\.\d{2}\.\d{6}')
       THEN try_strptime(updated_timestamp, '%Y-%m-%d-%H.%M.%S.%f') END AS updated_timestamp,
  _source_file,
  _loaded_at,
  CASE WHEN store_id IS NULL THEN 'FAIL' ELSE 'PASS' END AS dq_store_id,
  CASE WHEN store_name IS NULL THEN 'FAIL' ELSE 'PASS' END AS dq_store_name,
  CASE WHEN store_status IS NULL THEN 'FAIL' ELSE 'PASS' END AS dq_store_status,
  CASE WHEN store_open_date IS NULL THEN 'FAIL' ELSE 'PASS' END AS dq_open_date
FROM ranked WHERE rn = 1
