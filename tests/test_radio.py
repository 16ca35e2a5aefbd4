"""The radio queue against a direct walk over all vectors."""

import math

from cadenza.plans.catalog_jobs import DEFAULT_SEED_TITLE, prepared_catalog
from cadenza.plans.serving_jobs import radio_queue, recommend_for_title
from tests.conftest import data_dir


def _walk(rows, title, length):
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / (math.hypot(*a) * math.hypot(*b))
    last = min((r for r in rows if r.track_name == title), key=lambda r: (-r.popularity, r.row_no))
    played, queue = {title}, []
    while len(queue) < length:
        scored = [(cosine(last.features_list, r.features_list), r.popularity, -r.row_no, r) for r in rows if r.track_name not in played]
        if not scored:
            break
        last = max(scored, key=lambda s: (round(s[0], 13), *s[1:3]))[3]
        played.add(last.track_name)
        queue.append(last.row_no)
    return queue


def test_each_track_is_the_nearest_to_the_one_before(spark):
    folder = data_dir("sf0.001")
    catalog = prepared_catalog(spark, folder)
    queue = radio_queue(spark, folder, length=12, catalog=catalog).collect()
    assert [r.row_no for r in queue] == _walk(catalog.collect(), DEFAULT_SEED_TITLE, 12)
    first = recommend_for_title(spark, folder, k=1, catalog=catalog).first()
    assert (queue[0].row_no, queue[0].similarity) == (first.row_no, first.similarity)
    # The catalog has left the executors' memory.
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_ends_when_no_title_is_left(spark):
    folder = data_dir("sf0.001")
    few = prepared_catalog(spark, folder).where(f"track_name = '{DEFAULT_SEED_TITLE}' OR row_no % 90 = 1")
    others = few.where(f"track_name != '{DEFAULT_SEED_TITLE}'").select("track_name").distinct().count()
    assert radio_queue(spark, folder, catalog=few).count() == others
    assert radio_queue(spark, folder, " ").isEmpty() and radio_queue(spark, folder, "No such title", catalog=few).isEmpty()
