import time
from collections import Counter

import numpy as np

from tickerloom.llm.recurring import find_duplicate_keys


def find_recurring(spark, rows):
    def extract_keys(records):
        return (
            (np.array(keys, np.int64), np.full(len(keys), doc)) for doc, keys in records
        )

    return find_duplicate_keys(
        spark.createDataFrame(rows, "doc bigint, keys array<bigint>").repartition(3),
        extract_keys,
    )


def get_shuffle_ids(spark):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    return set(tracker.shuffleStatuses().keys().mkString(" ").split())


def test_duplicate_keys_match_brute_force(spark, many_tasks):
    rows = [
        (doc, [0, 100 + doc // 2, 200 + doc, *[300 + doc] * (doc % 3)])
        for doc in range(31)
    ] + [(31, [])]
    counts = Counter(key for _, keys in rows for key in keys)
    first_doc_by_key = {key: doc for doc, keys in reversed(rows) for key in keys}
    expected = {
        (key, doc, counts[key], first_doc_by_key[key])
        for doc, keys in rows
        for key in keys
        if counts[key] > 1
    }
    actual = (
        find_recurring(spark, rows).select("key", "doc", "total", "first").collect()
    )
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_key_shuffle_is_cleaned_up_before_result_is_read(spark):
    initial_shuffle_ids = get_shuffle_ids(spark)
    duplicates_df = find_recurring(spark, [(1, [7, 8]), (2, [7])])
    deadline = time.monotonic() + 5
    while get_shuffle_ids(spark) - initial_shuffle_ids and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_shuffle_ids(spark) <= initial_shuffle_ids
    assert duplicates_df.count() == 2
