-- Silver product without the job clock: the latest-loaded row per (sku_id),
-- ties broken by source file and then every other column, NULL lowest.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sku_id
    ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, division_code DESC NULLS LAST, division_desc DESC NULLS LAST, department_code DESC NULLS LAST, department_desc DESC NULLS LAST, class_code DESC NULLS LAST, class_desc DESC NULLS LAST, subclass_code DESC NULLS LAST, subclass_desc DESC NULLS LAST, vendor_id DESC NULLS LAST, vendor_name DESC NULLS LAST, style_id DESC NULLS LAST, style_desc DESC NULLS LAST, color_id DESC NULLS LAST, color_desc DESC NULLS LAST, color_family_desc DESC NULLS LAST, size DESC NULLS LAST, product_status DESC NULLS LAST, unit_retail_price DESC NULLS LAST, unit_launch_price DESC NULLS LAST, current_msrp DESC NULLS LAST, unit_cost DESC NULLS LAST, launch_date DESC NULLS LAST, season_code DESC NULLS LAST, season_code_desc DESC NULLS LAST, fashion_grade DESC NULLS LAST, ean DESC NULLS LAST, carryover DESC NULLS LAST, collection DESC NULLS LAST, price_status DESC NULLS LAST, exit_date DESC NULLS LAST, brand DESC NULLS LAST, material DESC NULLS LAST, product_life_cycle DESC NULLS LAST, created_timestamp DESC NULLS LAST, updated_timestamp DESC NULLS LAST
  ) AS rn
  FROM bronze_product
)
SELECT
  division_code,
  division_desc,
  department_code,
  department_desc,
  class_code,
  class_desc,
  subclass_code,
  subclass_desc,
  vendor_id,
  vendor_name,
  style_id,
  style_desc,
  color_id,
  color_desc,
  color_family_desc,
  size,
  sku_id,
  product_status,
  unit_retail_price,
  unit_launch_price,
  current_msrp,
  unit_cost,
  launch_date,
  season_code,
  season_code_desc,
  fashion_grade,
  ean,
  carryover,
  collection,
  price_status,
  exit_date,
  brand,
  material,
  product_life_cycle,
  CASE WHEN regexp_full_match(created_timestamp, '\d{4}-\d{2}-\d{2}-\d{2}\.\d{2}\.\d{2}\.\d{6}')
       THEN try_strptime(created_timestamp, '%Y-%m-%d-%H.%M.%S.%f') END AS created_timestamp,
  CASE WHEN regexp_full_match(updated_timestamp, '\d{4}-\d{2}-\d{2}-\d{2}\.\d{2}\.\d{2}\.\d{6}')
       THEN try_strptime(updated_timestamp, '%Y-%m-%d-%H.%M.%S.%f') END AS updated_timestamp,
  _source_file,
  _loaded_at,
  CASE WHEN sku_id IS NULL THEN 'FAIL' ELSE 'PASS' END AS dq_sku_id,
  CASE WHEN product_status IS NULL THEN 'FAIL' ELSE 'PASS' END AS dq_product_status,
  CASE WHEN unit_retail_price IS NULL OR unit_retail_price < 0 THEN 'FAIL' ELSE 'PASS' END AS dq_price
FROM ranked WHERE rn = 1
