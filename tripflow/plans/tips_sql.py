"""DuckDB SQL for the expected results of the tip plans that do not train a model."""

from tripflow.ml import tips

TIP_FEATURES = """
    SELECT passenger_count::bigint AS passenger_count, trip_distance,
        COLUMNS('pulocationid|dolocationid|payment_type')::varchar,
        fare_amount, tolls_amount, tip_amount
    FROM yellow_trips WHERE fare_amount <> 0
"""

LABELLED_TRIPS = f"(FROM ({TIP_FEATURES}) WHERE isfinite(fare_amount + tip_amount))"

_NUMERIC_STATS_QUERIES = [f"""
        SELECT '{name}' AS feature, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
            stddev_samp(x) AS stddev_value, NULL AS category_count,
            count(*) - count(x) AS null_count
        FROM (SELECT if(isfinite({name}::double), {name}, NULL)::double AS x FROM {LABELLED_TRIPS})
    """ for name in tips.TIP_FEATURES.numeric]
_CATEGORICAL_STATS_QUERIES = [f"""
        SELECT '{name}', NULL, NULL, NULL, NULL, count(DISTINCT {name}), count(*) - count({name})
        FROM {LABELLED_TRIPS}
    """ for name in tips.TIP_FEATURES.categorical]

TIP_FEATURE_INFO = " UNION ALL ".join(
    _NUMERIC_STATS_QUERIES + _CATEGORICAL_STATS_QUERIES
)

TIP_CATEGORY_VOCABULARY = f"""
    SELECT feature, category,
        row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS category_index
    FROM (
        UNPIVOT {LABELLED_TRIPS} ON pulocationid, dolocationid, payment_type
        INTO NAME feature VALUE category
    )
    GROUP BY feature, category
"""
