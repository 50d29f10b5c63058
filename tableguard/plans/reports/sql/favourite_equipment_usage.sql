-- uses: operation_rows
WITH favourites AS (
    SELECT DISTINCT agent_letter, agent_no, item_name, item_no, true AS favoured FROM agent_equipment
    WHERE agent_letter || agent_no || item_name || item_no IS NOT NULL
),
uses AS (
    SELECT agent_letter, agent_no, item_name, item_no, count(DISTINCT operation) AS n FROM operation_rows
    WHERE in_operation AND item || agent IS NOT NULL GROUP BY ALL
)
SELECT agent_letter, agent_no, count(favoured) AS n_favourites, count(*) FILTER (n IS NULL) AS n_unused,
       coalesce(sum(n), 0)::BIGINT AS n_uses, coalesce(sum(n) FILTER (favoured), 0)::BIGINT AS n_favourite_uses
FROM favourites FULL JOIN uses USING (agent_letter, agent_no, item_name, item_no)
GROUP BY ALL
