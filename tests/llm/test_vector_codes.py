"""Vector codes against plain loops over all entries, on invented vectors with ties, repeats and unusable rows."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from wxlake.llm import vectorcodes


@pytest.mark.parametrize("rows,entries,width,spread", [(2000, 64, 4, 80), (500, 64, 3, 3), (3, 5, 2, 4), (1, 1, 1, 9), (777, 37, 4, 30)])
def test_assignment_equals_all_distances(rows, entries, width, spread):
    rng = np.random.default_rng(rows)
    centres = rng.integers(-400, 400, (9, width))
    parts = centres[rng.integers(0, 9, rows)] + rng.integers(-spread, spread, (rows, width))
    book = np.concatenate([parts, parts])[rng.integers(0, 2 * rows, entries)]
    codes, sums, counts = vectorcodes.assign(parts, book)
    far = ((parts[:, None] - book) ** 2).sum(axis=2)
    assert (codes == far.argmin(axis=1)).all()
    assert (counts == np.bincount(codes, minlength=entries)).all()
    assert all((sums[k] == parts[codes == k].sum(axis=0)).all() for k in range(entries))


def expected(rows, parts, entries, rounds):
    usable = [(i, tuple(math.floor(256 * x) for x in v), c) for i, v, c in rows
              if v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    usable.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    size = 8 // parts
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for _, v, _ in usable]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        owners = [[nearest(p, v[p])[1] for v in cut] for p in range(parts)]
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p] for v, o in zip(cut, owners[p]) if o == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    digest = sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    coded = [(i, c, [nearest(p, v[p]) for p in range(parts)]) for (i, _, c), v in zip(usable, cut)]
    total = {}
    for _, c, found in coded:
        total[c] = total.get(c, 0) + sum(f for f, _ in found)
    return sorted(((str(i), str(c), "".join(f"{k:02x}" for _, k in found), sum(f for f, _ in found), total[c], digest)
                   for i, c, found in coded))


def test_codes_equal_plain_rounds(spark):
    rnd = random.Random(3)
    rows = [(i, [rnd.choice([-1, 0, 0.5]) + rnd.random() / 4 for _ in range(8)], rnd.choice([1, 1, 2, None])) for i in range(300)]
    rows += [rows[4], rows[9], (9, [0.0] * 8, 1), (None, [0.25] * 8, 3), (500, None, 1), (501, [None] + [0.1] * 7, 1),
             (502, [math.inf] + [0.1] * 7, 1), (503, [math.nan] * 8, None), (504, [0.1] * 4, 1), (505, [], 2)]
    rnd.shuffle(rows)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    for parts, entries, rounds in ((4, 20, 2), (2, 400 - 144, 1)):
        got = vectorcodes.compress_vectors(spark, table.repartition(5), parts, entries, rounds)
        assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in got.collect()) == expected(rows, parts, entries, rounds)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.1, 0.2], None), (2, None, 1)], "vec_id long, embedding array<float>, label int")
    row, = vectorcodes.compress_vectors(spark, table, 2).collect()
    assert (row.vec_id, row.code, row.error, row.label_error) == (1, "0000", 0, 0)
    assert vectorcodes.compress_vectors(spark, table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        vectorcodes.compress_vectors(spark, table, 3)
