-- Vocabulary of both account categories: values in code-point order, the null
-- entry last, names made unique ignoring case with __2, __3, ... suffixes.
WITH vals AS (
  SELECT 'COMPANY_TYPE' AS field, company_type AS value FROM vendor_accounts WHERE company_type IS NOT NULL
  UNION
  SELECT 'MEMBER_SEGMENT_ATV', member_segment_atv FROM vendor_accounts WHERE member_segment_atv IS NOT NULL),
entries AS (
  SELECT field, value FROM vals
  UNION ALL SELECT 'COMPANY_TYPE', NULL
  UNION ALL SELECT 'MEMBER_SEGMENT_ATV', NULL),
pos AS (
  SELECT field, value,
         CAST(row_number() OVER (PARTITION BY field ORDER BY value COLLATE "binary" ASC NULLS LAST) AS INTEGER) AS position,
         CASE WHEN value IS NULL THEN field || '_nan' ELSE field || '_' || value END AS base
  FROM entries)
SELECT field, position, value,
       CASE WHEN k = 1 THEN base ELSE base || '__' || CAST(k AS VARCHAR) END AS column_name
FROM (SELECT *, row_number() OVER (PARTITION BY field, lower(base) ORDER BY position) AS k FROM pos)
