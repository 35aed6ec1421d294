"""A small star with reruns, repeated names and lost keys, moved to dated facts."""

from rotativa.plans.migration import migrate_star


def test_a_migrated_star_has_one_load_a_day_and_one_key_a_name(spark, tmp_dir):
    facts = spark.sql("""select id_newspaper, id_topic, topic_count, to_timestamp(loaded) as creation_date from values
        (1L, 1L, 5L, '2024-03-10 07:00:00'), (1L, 1L, 6L, '2024-03-10 09:00:00'), (2L, 1L, 4L, '2024-03-10 09:00:00'),
        (1L, 9L, 3L, '2024-03-10 09:00:00'), (3L, 1L, 2L, '2024-03-11 07:00:00'), (1L, 2L, 1L, '2024-03-11 07:00:00'),
        (1L, 2L, 8L, null) as t(id_newspaper, id_topic, topic_count, loaded)""")
    newspapers = spark.sql("""select *, timestamp'2024-03-01 07:00:00' as creation_date
        from values (1L, 'one'), (2L, 'one'), (3L, null) as t(id_newspaper, newspaper)""")
    topics = spark.sql("""select *, timestamp'2024-03-01 07:00:00' as creation_date
        from values (1L, 'paz'), (2L, 'sol') as t(id_topic, topic)""")
    moved = migrate_star(facts, newspapers, topics, tmp_dir + "/first")
    rows = {(str(r.date), r.id_newspaper, r.id_topic, r.topic_count) for r in moved.collect()}
    assert rows == {("2024-03-10", 1, 1, 10), ("2024-03-11", 1, 2, 1)}
    read = spark.read.parquet
    assert [(r.id_newspaper, r.newspaper) for r in read(tmp_dir + "/first/dim_newspapers").collect()] == [(1, "one")]
    assert sorted(r.topic_count for r in read(tmp_dir + "/first/quarantine").collect()) == [2, 3, 8]
    again = migrate_star(moved.drop("date"), read(tmp_dir + "/first/dim_newspapers"), read(tmp_dir + "/first/dim_topics"),
                         tmp_dir + "/second")
    assert sorted(again.collect()) == sorted(moved.collect())
