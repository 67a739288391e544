WITH st AS (
  SELECT snapshot_id, count(*) AS n, count(*) - count(DISTINCT coalesce(CustomerNumber, '')) AS rep,
         CAST(max(CASE WHEN coalesce(CustomerNumber, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS ws
  FROM (SELECT DISTINCT * FROM customer_feed) GROUP BY 1
),
sc AS (WITH crows AS (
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
ok AS (SELECT * FROM screened WHERE outcome = 'accepted')
SELECT snapshot_id, _ord, CustomerNumber, CustomerName, outcome FROM screened)
SELECT st.snapshot_id, st.n AS customer_total,
       CAST(coalesce((SELECT count(DISTINCT CustomerNumber) FROM sc WHERE sc.snapshot_id = st.snapshot_id), 0) AS BIGINT) AS customer_new,
       CAST(coalesce((SELECT count(*) FROM sc WHERE sc.snapshot_id = st.snapshot_id AND outcome = 'accepted'), 0) AS BIGINT) AS customer_add,
       st.rep AS customer_repeat,
       CAST(coalesce((SELECT count(*) FROM sc WHERE sc.snapshot_id = st.snapshot_id AND outcome = 'rejected'), 0) + st.ws AS BIGINT) AS customer_invalid,
       CAST(coalesce(g.c, 0) AS BIGINT) AS customer_group_add
FROM st LEFT JOIN (SELECT snapshot_id, count(*) AS c FROM (WITH crows AS (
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
WHERE c.CustomerClass <> '' AND c.CustomerClass NOT IN (SELECT name FROM master_row WHERE doctype = 'customer_group')) WHERE TRUE GROUP BY 1) g USING (snapshot_id)
