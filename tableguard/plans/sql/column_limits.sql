-- The kind of each column, and the bounds on its value or, for text, its length.
SELECT unnest(names) AS column_name, kind, low, high
FROM (VALUES
    (['leader_letter', 'agent_letter'], 'text', 0, 1),
    (['code_name'], 'text', 0, 3),
    (['type_name', 'item_name'], 'text', 0, 20),
    (['first_name', 'last_name', 'actor', 'report_comment'], 'text', 0, 25),
    (['competence', 'specialty', 'incident_name', 'place', 'description', 'title'], 'text', 0, 30),
    (['operation_type'], 'text', 0, 40),
    (['report_type'], 'text', 0, 9223372036854775807),
    (['leader_no', 'agent_no', 'ordinal', 'success', 'percent'], 'integer', -128, 127),
    (['type_code', 'item_no'], 'integer', -32768, 32767),
    (['salary', 'n_successful', 'n_operations', 'n_lines', 'n_follow_ups', 'below'],
        'integer', -2147483648, 2147483647),
    (['incident_no'], 'integer', -9223372036854775808, 9223372036854775807),
    (['success_share'], 'decimal', NULL, NULL),
    (['start_date', 'end_date', 'report_date'], 'date', NULL, NULL)
) AS limits(names, kind, low, high)
