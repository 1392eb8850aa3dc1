"""SQL functions for users who query the model in Spark SQL.

``register_functions`` defines the label rules as temporary SQL functions.
They are SQL-bodied, so Spark inlines them into the calling query like any
built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Gender token of a label text: the SQL form of
# :func:`podium.functions.labels.gender_token`.
GENDER_TOKEN_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION gender_token(label STRING)
RETURNS STRING
RETURN CASE WHEN startswith(label, 'Men') THEN 'Men''s'
            WHEN startswith(label, 'Wom') THEN 'Women''s'
            ELSE 'Mixed' END
"""

# Gender token of a contest label that begins with its sport.
LABEL_TOKEN_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION label_token(sport STRING, event STRING)
RETURNS STRING
RETURN gender_token(trim(substring(event, length(sport) + 1)))
"""


def register_functions(spark: SparkSession) -> None:
    """Define ``gender_token(label)`` and ``label_token(sport, event)`` for
    this session."""
    spark.sql(GENDER_TOKEN_SQL)
    spark.sql(LABEL_TOKEN_SQL)
