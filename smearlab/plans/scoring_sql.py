"""DuckDB reference SQL for the tensor checksums expected from :func:`smearlab.plans.scoring.save_load_model`."""

SAVE_LOAD_MODEL = """
    SELECT tensor, shape, count(*) AS value_count, count(*) FILTER (value < 0) AS negative_count,
           sum(place * abs(value::DOUBLE)) AS weighted_sum
    FROM (SELECT tensor, shape, unnest(weights) AS value, generate_subscripts(weights, 1) AS place FROM model_weights)
    GROUP BY tensor, shape
"""
