"""Top topics of stored headlines; all of them are made up."""

import random

from rotativa.operators import cleaning, counting

HEADLINE = "date string, title string, newspaper string"


def test_top_topics_are_the_same_when_words_are_counted_first(spark):
    rng = random.Random(8)
    rows = [(f"2024-03-0{rng.randrange(1, 4)}", rng.choice(["", " "]) + " ".join(rng.choices("aabcdefgh", k=rng.randrange(7))), rng.choice(["uno", "dos", None]))
            for _ in range(400)] + [("2024-03-09", "a b a", "uno"), ("2024-03-09", None, "uno")]
    silver = cleaning.bronze_to_silver(spark.createDataFrame(rows, HEADLINE), ["h"])
    for k in (1, 7, 40, 1000):
        found = counting.top_topics_of_stored(silver, k).collect()
        assert sorted(found) == sorted(counting.top_topics_per_day(counting.topic_counts(silver), k).collect())
