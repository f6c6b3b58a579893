-- Registration phones in +27 form, with a strict validity flag.
WITH s AS (
  SELECT account_id, registration_phone,
         regexp_replace(registration_phone, '[ \t\-()]', '', 'g') AS p FROM accounts
), n AS (
  SELECT *, CASE
    WHEN regexp_full_match(p, '\+27[6-8][0-9]{8}') THEN p
    WHEN regexp_full_match(p, '0[6-8][0-9]{8}') THEN '+27' || substr(p, 2)
    WHEN starts_with(p, '27') AND length(p) = 11 THEN '+' || p END AS normalized
  FROM s
)
SELECT account_id, registration_phone, normalized,
       coalesce(regexp_full_match(normalized, '\+27[6-8][0-9]{8}'), false) AS strict_valid
FROM n
