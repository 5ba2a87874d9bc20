"""DuckDB reference queries that compute the people jobs' results from the source tables."""

_NAME_COLUMNS = "title, firstname, middlename, lastname, suffix"
_ADDRESS_COLUMNS = (
    "a.addressline1, a.addressline2, a.city, a.stateprovince, a.postalcode, a.country"
)
_IS_VALID_ADDRESS = "a.stateprovince IS NOT NULL AND a.country IS NOT NULL"

_CONTACTS_CTE = """
with_phone AS (SELECT *, unnest(CASE WHEN len(phones) > 0 THEN phones ELSE [NULL] END) AS phone FROM persons),
contacts AS (
    SELECT *, phone.phonenumber, phone.phonenumbertype,
           unnest(CASE WHEN len(emails) > 0 THEN emails ELSE [NULL] END) AS emailaddress
    FROM with_phone),
located AS (SELECT *, unnest(addresses) AS a FROM contacts)"""

INDIVIDUAL_CUSTOMERS = f"""
WITH {_CONTACTS_CTE}
SELECT businessentityid, {_NAME_COLUMNS}, emailpromotion, a.addresstype, {_ADDRESS_COLUMNS},
       phonenumber, phonenumbertype, emailaddress
FROM located WHERE upper(persontype) = 'IN' AND partnerid IS NULL AND {_IS_VALID_ADDRESS}"""

EMPLOYEE_DIRECTORY = f"""
WITH {_CONTACTS_CTE}
SELECT businessentityid, {_NAME_COLUMNS}, jobtitle, salespersonflag, salesquota, territoryname, territorygroup,
       {_ADDRESS_COLUMNS}, phonenumber, phonenumbertype, emailaddress
FROM employees e JOIN located USING (businessentityid)
LEFT JOIN territories t ON t.territoryid = e.territoryid WHERE {_IS_VALID_ADDRESS}"""

SALESPERSON_DIRECTORY = f"SELECT * EXCLUDE (salespersonflag) FROM ({EMPLOYEE_DIRECTORY}) WHERE salespersonflag"

DEPARTMENT_HISTORY = f"""
SELECT businessentityid, {_NAME_COLUMNS}, jobtitle, a.department, a.groupname, a.shift, a.startdate, a.enddate,
       a.enddate IS NULL AS is_current
FROM (SELECT businessentityid, jobtitle, unnest(assignments) AS a FROM employees)
JOIN persons USING (businessentityid)
WHERE a.department IS NOT NULL AND a.shift IS NOT NULL"""

CURRENT_DEPARTMENTS = f"SELECT * EXCLUDE (enddate, is_current) FROM ({DEPARTMENT_HISTORY}) WHERE is_current"

PARTNER_CONTACTS = f"""
WITH {_CONTACTS_CTE}
SELECT partnerid, partnertype, partnername, contacttype, {_NAME_COLUMNS}, emailpromotion,
       phonenumber, phonenumbertype, emailaddress
FROM partners JOIN contacts USING (partnerid)"""

PARTNER_ADDRESSES = f"""
SELECT partnerid, partnertype, partnername, a.addresstype, {_ADDRESS_COLUMNS}
FROM (SELECT *, unnest(addresses) AS a FROM partners) WHERE {_IS_VALID_ADDRESS}"""

STATES = f"""
SELECT a.stateprovince, a.country, count(*) OVER (PARTITION BY a.country) = 1 AS is_only_state,
       count(*) AS addresses
FROM (SELECT unnest(addresses) AS a FROM persons UNION ALL SELECT unnest(addresses) FROM partners)
WHERE {_IS_VALID_ADDRESS} GROUP BY a.stateprovince, a.country"""

SORTED_PERSONS = """
SELECT row_number() OVER (ORDER BY gender, birthdate, maritalstatus, yearlyincome, totalchildren,
                                   houseownerflag, commutedistance, businessentityid) AS sort_position,
       businessentityid, gender, birthdate, maritalstatus, yearlyincome, totalchildren, houseownerflag,
       commutedistance
FROM persons"""

TERRITORY_CHANGES = """
WITH latest AS (
    SELECT customerid, territoryid FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY orderdate DESC, salesorderid DESC) = 1)
SELECT businessentityid, p.territoryid AS old_territoryid,
       CASE WHEN customerid IS NULL THEN p.territoryid ELSE latest.territoryid END AS territoryid,
       customerid IS NOT NULL AS matched
FROM persons p LEFT JOIN latest ON customerid = businessentityid"""

ORGANISATION_ROLLUP = """
WITH staff AS (
    SELECT businessentityid,
           CASE WHEN coalesce(org, '') = '' THEN '' ELSE rtrim(unhex(org)::BIT::VARCHAR, '0') END AS code,
           coalesce((SELECT sum(subtotal) FROM order_headers WHERE salespersonid = businessentityid), 0) AS sales
    FROM employees WHERE regexp_full_match(coalesce(org, ''), '([0-9A-Fa-f]{2})*')),
prefixes AS (SELECT *, left(code, unnest(range(length(code)))) AS prefix FROM staff),
pairs AS (
    SELECT a.businessentityid AS above, b.businessentityid AS below, length(a.code) AS bits, b.sales
    FROM staff a JOIN prefixes b ON b.prefix = a.code)
SELECT businessentityid,
       (SELECT first(above ORDER BY bits DESC, above) FROM pairs WHERE below = businessentityid) AS manager_id,
       (SELECT count(*) FROM pairs WHERE above = businessentityid) AS subordinates,
       staff.sales + (SELECT coalesce(sum(sales), 0) FROM pairs WHERE above = businessentityid) AS team_sales
FROM staff"""
