"""rotativa: which words and word pairs each newspaper puts in its headlines, day by day.

The library turns stored RSS/Atom payloads and raw article pages into bronze headline
rows, cleans and tokenises the titles (silver), counts tokens and bigrams per day and
newspaper, stages each day's most frequent (newspaper, topic) pairs and loads them into a
star schema (newspaper and topic dimensions with dense keys, a fact table partitioned by
day). Everything is expressed with Spark DataFrames so that Catalyst plans the work.
"""

__version__ = "0.1.0"
