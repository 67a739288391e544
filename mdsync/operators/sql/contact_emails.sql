WITH crows AS (
  SELECT DISTINCT snapshot_id, setup_name, _ord,
    coalesce(CustomerNumber, '') AS CustomerNumber,
    coalesce(CustomerName, '') AS CustomerName,
    coalesce(CustomerClass, '') AS CustomerClass,
    coalesce(Email, '') AS Email,
    coalesce(ContactPerson, '') AS ContactPerson,
    coalesce(Address1, '') AS Address1,
    coalesce(Address2, '') AS Address2,
    coalesce(City, '') AS City,
    coalesce(State, '') AS State,
    coalesce(Zip, '') AS Zip,
    coalesce(Country, '') AS Country,
    coalesce(Phone1, '') AS Phone1,
    coalesce(Fax, '') AS Fax,
    coalesce(Hold, '') AS Hold,
    coalesce(Inactive, '') AS Inactive
  FROM customer_feed
),
screened AS (
  SELECT c.*, CASE WHEN c.CustomerName = '' THEN 'rejected'
                   WHEN c._ord = min(c._ord) FILTER (WHERE c.CustomerName <> '')
                        OVER (PARTITION BY c.snapshot_id, c.CustomerNumber) THEN 'accepted'
                   ELSE 'repeat' END AS outcome
  FROM crows c
  WHERE c.CustomerNumber <> '' AND c.CustomerNumber NOT IN (SELECT name FROM customer_master)
),
ok AS (SELECT * FROM screened WHERE outcome = 'accepted'),
cont AS (
  SELECT snapshot_id, CustomerNumber || ':' || ContactPerson || '- Contact' AS name,
         CustomerNumber AS customer, ContactPerson AS first_name,
         CASE WHEN regexp_full_match(Email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+$') THEN Email ELSE '' END AS email_id, Email AS raw_email
  FROM ok WHERE ContactPerson <> ''
)
SELECT snapshot_id, raw_email || '-' || name AS name, name AS parent, raw_email AS email_id, true AS is_primary
FROM cont WHERE regexp_full_match(raw_email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+$')
