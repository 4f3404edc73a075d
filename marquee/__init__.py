"""marquee: film-catalogue and audience-vote analytics on Spark DataFrames.

The package reads a title catalogue (titles, ratings, credits, people) and a
feed of audience votes, and computes rankings, actor profiles, co-star
relations, rating upkeep and live vote analytics as Spark jobs.

Layout:
    sources/    readers and writers: catalogue tables, TSV dumps, vote logs
    functions/  column expressions shared by the operators
    operators/  DataFrame -> DataFrame operators
    plans/      end-to-end jobs over a folder of catalogue tables
    streaming/  Structured Streaming jobs over the vote feed
"""

__version__ = "0.1.0"
