"""DuckDB reference SQL for categorical encoding and class weights."""

from peerlens.queries.preparation_sql import IDENTIFIED_PROVIDERS

CATEGORY_VOCABULARY = """
SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS code
FROM (
    SELECT 'state' AS feature, coalesce(nullif(state, ''), 'nan') AS category FROM prior_providers
    UNION
    SELECT 'provider_type', coalesce(nullif(provider_type, ''), 'nan') FROM prior_providers
)
"""

CATEGORY_CODES = f"""
WITH vocabulary AS ({CATEGORY_VOCABULARY})
SELECT provider_id, state, provider_type,
    coalesce(s.code, -1) AS state_code, coalesce(t.code, -1) AS provider_type_code
FROM ({IDENTIFIED_PROVIDERS})
LEFT JOIN vocabulary s ON s.feature = 'state' AND s.category = if(state = '', 'nan', state)
LEFT JOIN vocabulary t
    ON t.feature = 'provider_type' AND t.category = if(provider_type = '', 'nan', provider_type)
"""

CLASS_WEIGHTS = """
SELECT provider_id, label, if(label = 1, sum(1 - label) OVER () / sum(label) OVER (), 1) AS weight
FROM prior_providers
"""
