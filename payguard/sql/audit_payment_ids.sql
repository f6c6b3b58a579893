-- Per bank: accounts and counts failing the account number, instant-payment
-- id and branch code checks.
WITH s AS (
  SELECT *, regexp_replace(registration_phone, '[ \t\-()]', '', 'g') AS p FROM accounts
), n AS (
  SELECT *, CASE
    WHEN regexp_full_match(p, '\+27[6-8][0-9]{8}') THEN p
    WHEN regexp_full_match(p, '0[6-8][0-9]{8}') THEN '+27' || substr(p, 2)
    WHEN starts_with(p, '27') AND length(p) = 11 THEN '+' || p END AS normalized
  FROM s
), c AS (
  SELECT *,
    coalesce(regexp_full_match(account_number, '[0-9]{9,11}'), false) AS acct_ok,
    payshap_id IS NULL OR coalesce(payshap_id = normalized || '@' || bank
       AND regexp_full_match(bank, '[a-z_]+'), false) AS payshap_ok,
    coalesce(branch_code = CASE bank WHEN 'capitec' THEN '470010' WHEN 'fnb' THEN '250655'
       WHEN 'nedbank' THEN '198765' WHEN 'standard_bank' THEN '051001' WHEN 'absa' THEN '632005'
       WHEN 'tymebank' THEN '678910' WHEN 'discovery' THEN '679000'
       WHEN 'african_bank' THEN '430000' END, false) AS branch_ok
  FROM n
)
SELECT bank, count(*) AS accounts, count(*) FILTER (WHERE NOT acct_ok) AS bad_account_number,
       count(*) FILTER (WHERE NOT payshap_ok) AS bad_payshap_id,
       count(*) FILTER (WHERE NOT branch_ok) AS bad_branch_code
FROM c GROUP BY bank
