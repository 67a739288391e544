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
)
SELECT DISTINCT c.snapshot_id, c.CustomerClass AS name, c.CustomerClass AS customer_group_name,
       'All Customer Groups' AS parent_customer_group, coalesce(s.dialect = 'A', false) AS is_sync
FROM crows c LEFT JOIN sync_setup s ON s.setup_name = c.setup_name
WHERE c.CustomerClass <> '' AND c.CustomerClass NOT IN (SELECT name FROM master_row WHERE doctype = 'customer_group')
