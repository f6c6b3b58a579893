-- Account contract: valid flag and sorted names of broken rules.
SELECT account_id, len(reasons) = 0 AS valid, reasons FROM (
  SELECT account_id, list_sort(list_filter([
    CASE WHEN NOT coalesce(bank IN ('capitec','fnb','nedbank','standard_bank','absa','tymebank',
         'discovery','african_bank'), false) THEN 'bad_bank' END,
    CASE WHEN NOT coalesce(province IN ('GP','WC','KZN','EC','LP','MP','NW','FS','NC'), false)
         THEN 'bad_province' END,
    CASE WHEN account_age_days < 0 THEN 'bad_age' END,
    CASE WHEN registration_phone IS NULL OR NOT starts_with(registration_phone, '+27')
         OR length(registration_phone) <> 12 THEN 'bad_phone' END], lambda x: x IS NOT NULL)) AS reasons
  FROM accounts)
