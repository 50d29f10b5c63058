-- uses: row_keys, check_declared_limits, check_not_null, failed_checks
-- What is wrong with each distinct row of the model, taken by itself.
SELECT table_name, row_id, key, has_null,
       bool_or(fault = 'limit') IS TRUE AS over_limit,
       has_null OR bool_or(fault = 'null') IS TRUE AS lacks_value,
       bool_or(fault = 'given') IS TRUE AS fails_as_given,
       bool_or(fault = 'repaired') IS TRUE AS fails_after_repair
FROM row_keys LEFT JOIN (
    SELECT table_name, row_id, 'limit' AS fault FROM check_declared_limits
    UNION ALL SELECT table_name, row_id, 'null' FROM check_not_null
    UNION ALL SELECT table_name, row_id, 'given' FROM failed_checks WHERE as_given
    UNION ALL SELECT table_name, row_id, 'repaired' FROM failed_checks WHERE after_repair
) USING (table_name, row_id)
GROUP BY table_name, row_id, key, has_null
