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
addr AS (
  SELECT o.snapshot_id, o.CustomerNumber || ':' || o.CustomerName || '- Address' AS name,
         o.CustomerNumber AS customer, o.CustomerName AS address_title, 'Shipping' AS address_type,
         o.Address1 AS address_line1, o.Address2 AS address_line2, o.City AS city, o.State AS state,
         o.Zip AS pincode, o.Phone1 AS phone, o.Fax AS fax,
         CASE WHEN o.Country = '' THEN s.country ELSE o.Country END AS country,
         CASE WHEN regexp_full_match(o.Email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+$') THEN o.Email ELSE '' END AS email_id
  FROM ok o LEFT JOIN sync_setup s ON s.setup_name = o.setup_name
  WHERE o.Address1 <> ''
)
SELECT * FROM addr
