"""Reference SQL for the queries in :mod:`regressions` that need no matrix algebra."""

from factorloom.queries.shared_sql import (
    STUDY_PERIOD_FILTER,
    LABELLED_ROWS,
    SPLIT_EXPR,
    TARGET,
)

ENTITY_MEAN_FORECAST = f"""
WITH study AS (SELECT {SPLIT_EXPR} AS split, id, eom, {TARGET} FROM {LABELLED_ROWS} WHERE {STUDY_PERIOD_FILTER}),
own AS (SELECT id, avg({TARGET}) AS own_mean FROM study WHERE split = 'train' GROUP BY id),
overall AS (SELECT avg({TARGET}) AS y_null FROM study WHERE split = 'train')
SELECT study.*, coalesce(own_mean, y_null) AS pred, y_null, own_mean IS NOT NULL AS is_seen
FROM study LEFT JOIN own USING (id), overall
WHERE split <> 'train'
"""
