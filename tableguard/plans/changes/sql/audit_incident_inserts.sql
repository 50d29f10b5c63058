-- uses: typed_requests
WITH RECURSIVE fit AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS turn
    FROM (
        SELECT row_id, actor, date_trunc('second', entered_at) AS logged_at,
               incident_name, cell['incident_no']::BIGINT AS incident_no, cell['place'] AS place
        FROM typed_requests WHERE verb = 'insert' AND target_table = 'incident' AND conforms AND length(actor) <= 25
    )
    ANTI JOIN incident AS by_name USING (incident_name)
    ANTI JOIN incident AS by_number USING (incident_no)
    WHERE incident_name IS NOT NULL AND incident_no IS NOT NULL AND place IS NOT NULL
),
one_at_a_time AS (
    SELECT 0::BIGINT AS turn, true AS lost, []::VARCHAR[] AS names, []::BIGINT[] AS numbers
    UNION ALL
    SELECT fit.turn, list_contains(names, incident_name) OR list_contains(numbers, incident_no) AS is_taken,
           if(is_taken, names, list_append(names, incident_name)),
           if(is_taken, numbers, list_append(numbers, incident_no))
    FROM one_at_a_time AS so_far JOIN fit ON fit.turn = so_far.turn + 1
)
SELECT actor, logged_at, incident_name, incident_no, place FROM fit JOIN one_at_a_time USING (turn) WHERE NOT lost
