-- National id checks at as-of date 2024-12-31.
WITH a AS (
  SELECT account_id, id_number,
         coalesce(regexp_full_match(id_number, '[0-9]{13}'), false) AS fmt FROM accounts
), d AS (
  SELECT *,
    CASE WHEN fmt THEN try_strptime(
      CAST(CASE WHEN TRY_CAST(substr(id_number, 1, 2) AS INT) <= 24 THEN 2000 ELSE 1900 END
           + TRY_CAST(substr(id_number, 1, 2) AS INT) AS VARCHAR) || substr(id_number, 3, 4), '%Y%m%d')::DATE
    END AS birth,
    CASE WHEN fmt THEN (
      SELECT sum(CASE WHEN i % 2 = 1 THEN (CASE WHEN 2 * x > 9 THEN 2 * x - 9 ELSE 2 * x END) ELSE x END)
      FROM (SELECT unnest(range(13)) AS i,
                   unnest([TRY_CAST(substr(reverse(id_number), k + 1, 1) AS INT) FOR k IN range(13)]) AS x)
    ) END AS luhn_total,
    CASE WHEN fmt THEN (
      SELECT sum(CASE WHEN i % 2 = 0 THEN (CASE WHEN 2 * x > 9 THEN 2 * x - 9 ELSE 2 * x END) ELSE x END)
      FROM (SELECT unnest(range(12)) AS i,
                   unnest([TRY_CAST(substr(reverse(substr(id_number, 1, 12)), k + 1, 1) AS INT) FOR k IN range(12)]) AS x)
    ) END AS check_total
  FROM a
), r AS (
  SELECT *, CASE WHEN id_number IS NULL THEN 'missing' WHEN NOT fmt THEN 'format'
                 WHEN birth IS NULL THEN 'bad_date' WHEN luhn_total % 10 <> 0 THEN 'bad_checksum'
            END AS reason FROM d
)
SELECT account_id, reason IS NULL AS valid, reason,
       CASE WHEN fmt THEN ((10 - check_total % 10) % 10)::INT END AS expected_check_digit,
       CASE WHEN fmt THEN birth END AS birth_date,
       CASE WHEN fmt THEN CASE WHEN TRY_CAST(substr(id_number, 7, 4) AS INT) >= 5000 THEN 'M' ELSE 'F' END END AS gender,
       CASE WHEN fmt THEN substr(id_number, 11, 1) = '0' END AS citizen
FROM r
