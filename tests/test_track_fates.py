"""Every raw track row has one fate, which follows the cleaning step by step."""

import math
from collections import Counter, defaultdict

import pytest

from cadenza import jobs
from cadenza.functions.nulls import NULL_TOKENS
from cadenza.sources.tables import TRACKS, read_table


def plain_fates(rows):
    fates, seen, groups = {}, set(), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.row_no):
        cells = tuple(r)[1:]
        if any(c is None or c in NULL_TOKENS or isinstance(c, float) and math.isnan(c) for c in cells):
            fates[r.row_no] = ("missing value", None)
        elif cells in seen:
            fates[r.row_no] = ("exact repeat", None)
        else:
            seen.add(cells)
            groups[r.track_id.lower()].append(r)
    for key, group in groups.items():
        real = 0 <= sum(r.popularity for r in group) / len(group) <= 100
        for k, r in enumerate(group):
            fates[r.row_no] = ("out of range", None) if not real else ("merged" if k else "kept", key)
    return fates


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_fates_follow_the_cleaning(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = jobs.track_row_fates(spark, data_dir).collect()
    assert {r.row_no: tuple(r)[1:] for r in found} == plain_fates(read_table(spark, data_dir, TRACKS).collect())
    assert len(found) == read_table(spark, data_dir, TRACKS).count()
    kept = Counter(r.clean_track_id for r in found if r.fate == "kept")
    assert kept == Counter(r.track_id for r in jobs.clean_tracks(spark, data_dir).select("track_id").collect())
    assert set(kept.values()) == {1} and len({r.fate for r in found}) == 5
