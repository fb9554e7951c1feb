-- The ids reachable from each customer through shared numbers or shared name and birth date.
WITH RECURSIVE people AS (
    SELECT cst_id, bdate, nullif(translate(
        trim(COLUMNS(['cst_key', 'cst_firstname', 'cst_lastname']), ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ), '')
    FROM $customers_with_demographics
),
links (from_id, to_id) AS (
    SELECT a.cst_id, b.cst_id FROM people a JOIN people b USING (cst_key)
    UNION
    SELECT a.cst_id, b.cst_id FROM people a JOIN people b USING (cst_firstname, cst_lastname, bdate)
),
reachable (cst_id, other_id) AS (
    SELECT cst_id, cst_id FROM people
    UNION
    SELECT cst_id, to_id FROM reachable JOIN links ON from_id = other_id
)
SELECT cst_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
