"""Declared schemas of the catalogue dumps, the vote feed and derived files.

Dumps are never schema-inferred: every reader takes one of these types.
"""

from pyspark.sql import types as T

TITLE_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("title_type", T.StringType()),
    T.StructField("primary_title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("is_adult", T.IntegerType()),
    T.StructField("start_year", T.IntegerType()),
    T.StructField("end_year", T.IntegerType()),
    T.StructField("runtime_minutes", T.IntegerType()),
    T.StructField("genres", T.StringType()),
])

RATING_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("num_votes", T.LongType()),
])

CREDIT_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("ordering", T.IntegerType()),
    T.StructField("nconst", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("characters", T.StringType()),
])

PERSON_SCHEMA = T.StructType([
    T.StructField("nconst", T.StringType()),
    T.StructField("primary_name", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("death_year", T.IntegerType()),
    T.StructField("primary_profession", T.StringType()),
    T.StructField("known_for_titles", T.StringType()),
])

# One received line of the vote feed: delivery sequence number, cast time
# and the raw text ("tconst<TAB>score").
VOTE_FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# A vote log line: headerless, tab-separated tconst, score, minute.
VOTE_LOG_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("minute", T.TimestampType()),
])

TITLE_TABLE_SCHEMA = T.StructType(TITLE_SCHEMA.fields + [
    T.StructField("average_rating", T.DoubleType()),
])
