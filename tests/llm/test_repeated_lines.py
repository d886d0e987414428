import os
import random

from trafficlens.llm import repeated_lines


def expected(texts, min_words):
    """Lay every two texts against each other at every shift, word by word."""
    words = {k: (t or "").split() for k, t in texts}
    gone = set()
    for later, a in words.items():
        for source, b in words.items():
            for shift in range(1 if source == later else -len(b), len(a)) if source <= later else ():
                run = 0
                for p in range(max(0, shift), min(len(a), len(b) + shift) + 1):
                    if p < min(len(a), len(b) + shift) and a[p] == b[p - shift]:
                        run += 1
                        continue
                    if run >= min_words:
                        gone |= {(later, i) for i in range(p - run, p)}
                    run = 0
    return gone


def found(df, min_words):
    runs = repeated_lines.repeated_runs(df, min_words=min_words).collect()
    places = [(r.doc_id, i) for r in runs for i in range(r.start, r.end)]
    assert len(places) == len(set(places))
    return set(places)


def test_runs_with_odd_rows(spark):
    passage = "\n".join(f"line {i} of a passage" for i in range(6))
    long = "word " * 60
    texts = [(1, "start\n" + passage + "\nend"), (2, None), (3, ""), (4, "other\n\n" + passage.replace("3 of", "3 off") + "\n" + passage), (5, long), (6, "a\n" + long + "\nb"),
             (7, "short line\nshort line"), (8, "short line"), (9, (passage + "\n") * 3), (10, "é\n" + passage)]
    df = spark.createDataFrame([(*t, "x", 1) for t in texts], "doc_id long, text string, hash string, line int")
    assert found(df, 20) == expected(texts, 20)
    rows = {r.doc_id: (r.text, r.removed_lines) for r in repeated_lines.without_repeats(df, min_words=20).collect()}
    assert len(rows) == len(texts) and rows[10] == ("é", 6) and rows[6] == ("a\nb", 1) and rows[2] == (None, 0) and rows[7][1] == 0
    assert repeated_lines.without_repeats(df.limit(0)).count() == 0


def test_short_runs_whose_lines_also_lie_elsewhere(spark):
    # Made-up texts of few different lines: most lines occur early, most passages only later.
    rng = random.Random(3)
    lines = [" ".join(f"w{i}" for _ in range(rng.choice([1, 3, 6, 9, 14]))) for i in range(14)]
    texts = [(k, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)))) for k in range(150)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert found(df, 20) == expected(texts, 20)


def test_passages_that_begin_and_end_inside_lines(spark):
    # Made-up texts around parts of one passage, laid out in different lines.
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(90)]
    texts = [(0, "one two " + " ".join(passage[:60]) + " three\nfour"), (1, "five\nsix " + "\n".join(passage[:60]) + " seven\neight")]
    for k in range(2, 60):
        start = rng.randrange(60)
        part = passage[start : start + rng.randrange(10, 70)]
        around = [[f"k{k}.{side}.{i}" for i in range(rng.randrange(30))] for side in range(2)]
        texts.append((k, "".join(w + rng.choice("   \n") for w in around[0] + part + around[1])))
    df = spark.createDataFrame(texts, "doc_id long, text string")
    gone = expected(texts, 50)
    assert found(df, 50) == gone and len({k for k, _ in gone}) > 5
    rows = {r.doc_id: r.text for r in repeated_lines.without_repeats(df).collect()}
    assert rows[1] == "five\nsix seven\neight"
    for k, text in texts:
        assert rows[k].split() == [w for i, w in enumerate(text.split()) if (k, i) not in gone]


def test_rows_that_share_a_key_or_have_none(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, "a " + passage), (1, "b " + passage), (1, "c"), (None, "d " + passage), (None, None), (2, passage + " e")]
    found = repeated_lines.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == [(0, ""), (0, "d " + passage), (1, "a "), (1, "b "), (1, "c"), (2, "e")]


def test_stretches_do_not_stay_on_disk(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(root))
    df = spark.createDataFrame([(i, " ".join(f"p{j}" for j in range(60))) for i in range(3)], "doc_id long, text string")
    assert repeated_lines.repeated_runs(df).count() == 2
    made = set(os.listdir(root)) - before
    assert any(name.startswith("met-") for name in made) and not any(name.startswith("stretches-") for name in made)


def test_windows_do_not_stay_on_disk(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(root))
    texts = [" ".join("x" if j == 10 * i else f"p{j}" for j in range(120)) for i in range(3)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert found(df, 50) == expected(list(enumerate(texts)), 50) != set()
    made = set(os.listdir(root)) - before
    assert any(name.startswith("later-") for name in made) and not any(name.startswith("windows-") for name in made)
