"""Column dependencies, compared with counting every set of up to three columns."""

from __future__ import annotations

import os
from itertools import combinations

import pandas as pd
import pytest
from sprintlake.plans import jobs


def plain(rows, most):
    rows = rows.drop_duplicates()
    n, columns, found = len(rows), list(rows.columns), []
    codes = rows.apply(lambda c: pd.factorize(c, use_na_sentinel=False)[0])
    for size in range(most + 1):
        for chosen in combinations(columns, size):
            if chosen and not codes.duplicated(list(chosen), keep=False).sum() * 10 >= 9 * n:
                continue
            for other in columns:
                if other in chosen or any(d == other and set(part) <= set(chosen) for part, d, _ in found):
                    continue
                sizes = codes.groupby([*chosen, other]).size()
                stay = sizes.groupby(level=list(range(size))).max().sum() if size else sizes.max()
                if (n - stay) * 100 <= n:
                    found.append((chosen, other, int(n - stay)))
    return sorted((",".join(s), d, e) for s, d, e in found)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_dependencies_of_the_historical_feed(spark, data_root, name):
    folder = os.path.join(data_root, name)
    raw = spark.read.parquet(f"{folder}/draft_history.parquet").toPandas()
    raw = raw.apply(lambda c: c.map(lambda v: v.strip("".join(map(chr, range(33)))) if v is not None else None))
    found = sorted(tuple(r) for r in jobs.run_column_dependencies(spark, folder).collect() if r.determinants.count(",") < 3)
    assert found == plain(raw, 3) and len(found) >= 3
