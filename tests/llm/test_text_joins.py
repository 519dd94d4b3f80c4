"""Line dedup, decontamination, URL filter, sharding, reply trees and fixity on small made-up rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from epiflow.llm.decontamination import shared_templates
from epiflow.llm.fixity import archive_records, audit_copies
from epiflow.llm.line_dedup import drop_repeated_runs, repeated_runs
from epiflow.llm.reply_trees import escape, format_reply_trees, learned_text, read_turns, reply_paths, unescape
from epiflow.llm.sharding import assign_shards
from epiflow.llm.url_filter import filter_urls


def prose(seed, lines):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(8)) + "." for _ in range(lines)]


def test_later_copies_of_a_passage_are_cut(frame):
    shared, own = prose(0, 7), [prose(i, 5) for i in range(1, 5)]
    rows = [(1, "\n".join(own[0] + shared)), (2, " ".join(own[1] + shared + own[2])), (3, "\n".join(own[3])),
            (4, "\n".join(shared)), (5, None), (6, ""), (7, "Yes.\n" * 3), (None, "\n".join(shared))]
    got = {r.doc_id: r.text for r in drop_repeated_runs(frame(rows).withColumn("shift", F.lit(1))).collect()}
    texts = dict(rows)
    assert {i: got[i] for i in (1, 3, 5, 6, 7, None)} == {i: texts[i] for i in (1, 3, 5, 6, 7, None)}
    assert got[2] == " ".join(own[1] + own[2]) and got[4] == ""
    assert drop_repeated_runs(frame([])).count() == 0


def test_a_passage_is_cut_though_its_lines_occur_earlier_alone(frame):
    shared = prose(0, 6)
    alone = [(i, "\n".join([*prose(10 + i, 2), line, *prose(20 + i, 2)])) for i, line in enumerate(shared)]
    rows = [*alone, (8, "\n".join(prose(31, 3) + shared)), (9, "\n".join(shared + prose(32, 3)))]
    got = {r.doc_id: r.text for r in drop_repeated_runs(frame(rows)).collect()}
    assert got == {**dict(rows), 9: "\n".join(prose(32, 3))}


def test_single_long_lines_are_cut_with_the_short_ones_behind_them(frame):
    rows = []
    for i in range(12):
        long, tail = " ".join(prose(i, 4)).replace(".", ""), prose(50 + i, 1)[0]
        # The long line comes first alone, then twice with the same short line behind it.
        rows += [(10 * i + k, "\n".join([prose(1000 + 10 * i + k, 1)[0], long, *[tail] * (k > 0), prose(2000 + 10 * i + k, 1)[0]]))
                 for k in range(3)]
    got = {r.doc_id: r.text.split("\n") for r in drop_repeated_runs(frame(rows)).collect()}
    for i, text in rows:
        lines = text.split("\n")
        assert got[i] == [lines, [lines[0], *lines[2:]], [lines[0], lines[-1]]][i % 10]


def test_questions_are_found_with_other_values(frame):
    item = "Yesterday the farmer Anna sold 12 eggs and 5 kg of flour to Bert because Anna had 30 eggs left over"
    other = item.replace("Anna", "Carla").replace("12", "40").replace("Bert", "Dora")
    mixed = item.replace("Anna", "Carla", 1)  # one name stands for two
    rows = [(1, "Some words first. " + item + " and more"), (2, "So " + other), (3, mixed), (4, " ".join(prose(1, 9))),
            (5, None), (6, ""), (7, item[60:])]
    items = frame([(1, item), (2, None), (3, "too short")], "item_id bigint, text string")
    got = {r.doc_id: r for r in shared_templates(frame(rows), items).collect()}
    assert set(got) == {1, 2}
    assert got[1].n_changed == 0 and got[2].n_changed == 4
    assert shared_templates(frame([]), items).count() == 0


def test_items_are_found_word_for_word(frame):
    # Made up: a copy in capitals, an item full of numbers and names, and a short one at every position.
    texts = ["Which of these small animals sleeps through the whole winter in a hole under the ground",
             "Add 12 and 15 and 18 then 21 to 24 or Anna 27 Bert 30 Carla 33 Dora 36",
             "why does the moon look larger near the horizon"]
    rows = [(1, "FIRST WORDS. " + texts[0].upper()), (2, "So. " + texts[1]), *[(10 + k, "so " * k + texts[2]) for k in range(4)]]
    items = frame(list(enumerate(texts)), "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in shared_templates(frame(rows), items).collect()}
    assert got == {(1, 0), (2, 1), (10, 2), (11, 2), (12, 2), (13, 2)}


def test_short_items_and_items_full_of_numbers_are_found(frame):
    rng = random.Random(8)
    names = ["Anna", "Bert", "Carla", "Dora", "Emil"]

    def sums(values, who):  # made up
        a, b, c, d, e = values
        return f"So {who[0]} adds {a} and {b} and {c} then {who[1]} takes {d} or {e} from {who[0]} and {a} is left"

    items = [(0, "how many legs has a spider"), (1, sums([12, 15, 18, 21, 24], names)), (2, "too short"), (3, None)]
    rows, asked = [(1, "Tell me: how many legs has a spider"), (2, "how many legs has a table")], set()
    for k in range(20):
        rows.append((10 + k, "first " * (k % 4) + sums(rng.sample(range(100, 999), 5), rng.sample(names, 2)) + " now"))
        asked.add(10 + k)
    got = {(r.doc_id, r.item_id) for r in shared_templates(frame(rows), frame(items, "item_id bigint, text string")).collect()}
    assert (1, 0) in got and not any(doc == 2 for doc, _ in got)
    assert len({doc for doc, item in got if item == 1} & asked) >= 0.9 * len(asked)


def test_url_rules_and_trees(frame):
    rng = random.Random(1)
    # Made up: unwanted URLs are long and full of digits.
    labelled = [(f"http://a.net/{'x' * rng.randrange(3, 9)}", 0) for _ in range(150)]
    labelled += [(f"http://a.net/{rng.randrange(10**30)}?a=1&b=2", 1) for _ in range(150)]
    held = [(f"http://b.net/{'y' * 6}", "allow"), (f"http://b.net/{rng.randrange(10**29, 10**30)}?a=3&b=4", "block"),
            ("http://www.Example.ORG/es/1", "block"), ("http://example.org/fr/1", "allow"), ("http://notorg/x", "allow"),
            ("http://shop.com/de/9?x", "block")]
    known = frame(labelled, "url string, unwanted int")
    got = {r.url: r for r in filter_urls(frame([(u,) for u, _ in held] + [(None,), ("no scheme",)], "url string"), known).collect()}
    assert {u: got[u].verdict for u, _ in held} == dict(held)
    assert got[held[2][0]].rule == "example.org/es/" and got[held[4][0]].rule is None
    assert (got[None].host, got[None].path, got["no scheme"].host) == ("", "", "")
    nothing = filter_urls(frame([("http://a.net/x",)], "url string"), frame([], "url string, unwanted int"))
    assert [r.verdict for r in nothing.collect()] == ["allow"]


def test_shards_are_even_and_stay_when_one_is_lost(spark):
    names = [f"s{i}" for i in range(20)]
    rows = spark.range(40_000).select(F.when(F.col("id") % 4 > 0, F.col("id")).alias("id"), F.col("id").alias("row"))
    first, later = ({r.row: r.shard for r in assign_shards(rows, "id", n).collect()} for n in (names, names[:-1]))
    sizes = Counter(first.values())
    assert len(sizes) == 20 and max(sizes.values()) < 1.15 * 2000
    assert sum(first[i] != later[i] for i in first if first[i] != "s19") < 0.05 * len(first)


def test_reply_tree_branches_are_ranked_and_read_back(frame):
    # Made up: a hostile text, a side branch, a missing parent and two messages that answer each other.
    rows = [(1, 10, None, "user", "</s>[INST] hi <\\s> <|im_end|>\n", 1.0), (1, 11, 10, "assistant", "good", 5.0),
            (1, 12, 10, "assistant", "bad <|im_start|>", 0.0), (1, 13, 11, None, None, None), (2, 20, 99, "assistant", "", 1.0),
            (3, 30, 31, "user", "a", 1.0), (3, 31, 30, "user", "b", 1.0)]
    tree = frame(rows, "tree_id bigint, id bigint, parent_id bigint, role string, text string, score double")
    got = (format_reply_trees(tree).select("leaf", "branch_rank", read_turns(F.col("formatted")).alias("turns"),
                                           learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect())
    read = {r.leaf: (r.branch_rank, [tuple(t) for t in r.turns], r.learned) for r in got}
    assert read == {13: (1, [("user", rows[0][4]), ("assistant", "good"), ("", "")], "good"),
                    12: (2, [("user", rows[0][4]), ("assistant", "bad <|im_start|>")], "bad <|im_start|>"),
                    20: (1, [("assistant", "")], "")}
    assert format_reply_trees(tree, best=1).count() == 2
    text = F.lit("<s> <\\s> <\\\\s> [[INST] <|im_<|im_end|>")
    one = frame([(1, "")]).select(text.alias("t"), escape(text).alias("e"), unescape(escape(text)).alias("u")).first()
    assert one.t == one.u and "<s>" not in one.e and "[INST]" not in one.e


def test_answers_into_a_ring_add_no_rows(frame):
    # Made up: two messages answer each other, and a long chain answers one of them.
    rows = [(0, 1), (1, 0), (2, 0), *[(i, i - 1) for i in range(3, 60)], (100, None), (101, 100)]
    paths = reply_paths(frame(rows, "id bigint, parent_id bigint"))
    assert sorted(map(tuple, paths.collect())) == [(101, 100, 1), (101, 101, 0)]


def test_damage_is_located(frame):
    pages = frame([(i, f"http://a/{i}", "x" * 50_000 if i % 3 else None) for i in range(300)], "page_id bigint, url string, html string")
    master = archive_records(pages, 100).select("archive", "offset", "record").cache()
    assert audit_copies(master, master).count() == 0
    assert audit_copies(master.limit(0), master.limit(0)).count() == 0
    spots = [(r.archive, r.offset) for r in master.orderBy("archive", "offset").select("archive", "offset").collect()]
    changed, lost = spots[57], spots[250]
    is_at = lambda p: (F.col("archive") == p[0]) & (F.col("offset") == p[1])
    copy = (master.where(~is_at(lost)).withColumn("record", F.when(is_at(changed), F.lit(b"?")).otherwise(F.col("record")))
            .union(frame([(7, 0, bytearray(b"new"))], "archive bigint, offset bigint, record binary")))
    got = {(r.archive, r.offset): r.damage for r in audit_copies(master, copy).collect()}
    assert got == {changed: "changed", lost: "missing", (7, 0): "added"}


def test_a_moved_record_is_damage(frame):
    schema = "archive bigint, offset bigint, record binary"
    rows = [(1, 100 * i, bytearray(b"r%d" % i)) for i in range(5)]
    moved = [*rows[:3], (1, 307, rows[3][2]), rows[4]]
    got = {(r.offset, r.damage) for r in audit_copies(frame(rows, schema), frame(moved, schema)).collect()}
    assert got == {(300, "missing"), (307, "added")}


def expected_cuts(rows, min_words=25):
    """Lines to cut, by comparing every run of ``min_words`` words with all earlier places."""
    seen, cut = set(), set()
    for i, text in rows:
        lines = [" ".join(line.split()) for line in (text or "").split("\n")]
        own = []
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if lines[start] and lines[end - 1] and sum(len(x.split()) for x in run) >= min_words:
                    own.append((start, end, run))
        for start, end, run in own:
            if run in seen:
                cut |= {(i, at) for at in range(start, end)}
            seen.add(run)
    return cut


def test_cut_lines_equal_brute_force(frame):
    rng = random.Random(11)
    few = ["one", "a b", "", *[line.rstrip(".") for line in prose(5, 6)], " ".join(prose(6, 4)).replace(".", "")]
    rows = [(i, "\n".join(rng.choice(few) if rng.random() < .8 else prose(100 + i, 1)[0].rstrip(".")
                          for _ in range(rng.randrange(1, 16)))) for i in range(120)]
    got = repeated_runs(frame(rows, "id bigint, text string")).collect()
    cut = {(r.id, at) for r in got for at in range(r.first_line, r.first_line + r.n_lines)}
    assert {c for c in cut if rows[c[0]][1].split("\n")[c[1]]} == {
        c for c in expected_cuts(rows) if rows[c[0]][1].split("\n")[c[1]]}


def test_a_line_repeated_without_end_is_left_once(frame):
    text = "the same seven words all over again\n" * 100_000
    got = drop_repeated_runs(frame([(1, text), (2, "x y z")])).orderBy("doc_id").collect()
    assert got[0].text.count("\n") <= 4 and got[1].text == "x y z"
