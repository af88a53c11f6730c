-- uses: stays
WITH edges AS (
    SELECT email_key, org_kind, first_day AS edge FROM stays
    UNION
    SELECT email_key, org_kind, nullif(final_day, DATE '9999-12-31') + 1 FROM stays
), winners AS (
    SELECT e.*, s.row_id, s.org_unit
    FROM edges e
    LEFT JOIN stays s ON s.email_key = e.email_key AND s.org_kind = e.org_kind
        AND edge BETWEEN first_day AND coalesce(final_day, DATE '9999-12-31')
    WHERE edge IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY e.email_key, e.org_kind, edge ORDER BY first_day DESC, s.row_id DESC
    ) = 1
), changes AS (
    SELECT * FROM winners
    QUALIFY row_id
        IS DISTINCT FROM lag(row_id) OVER (PARTITION BY email_key, org_kind ORDER BY edge)
)
SELECT email_key AS email, org_kind, edge AS valid_from,
    lead(edge) OVER (PARTITION BY email_key, org_kind ORDER BY edge) - 1 AS valid_to,
    row_id AS assignment_row_id, org_unit
FROM changes
QUALIFY row_id IS NOT NULL
