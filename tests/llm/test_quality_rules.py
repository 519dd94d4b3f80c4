import re
from collections import Counter

from pyspark.sql import functions as F

from epiflow.llm.quality_rules import document_quality, judge_quality
from epiflow.sources.tables import read_table


def counts(text):
    """The same counts, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_counts_match_a_word_by_word_reading(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    got = {r.doc_id: tuple(r)[1:7] for r in document_quality(spark, sf001).collect()}
    assert got == {k: counts(v) for k, v in texts.items()}


def test_documents_labelled_good_are_kept(spark, sf001):
    judged = document_quality(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").where("NOT base_failed")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
            .collect()}
    assert kept[1] == 1.0
    assert kept[0] < 0.25


def test_odd_texts(frame):
    a = "one two three four five "
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, a * 3), (5, "Good text stands here and goes on for ten words.\nhome | about | contact"),
            (6, a * 40_000), (6, a * 40_000)]
    docs = frame(rows).withColumn("n_words", F.lit("clash"))
    got = [(r.doc_id, r.n_words, r.n_repeat_words, r.kept, r.clean_text) for r in judge_quality(docs).orderBy("doc_id").collect()]
    assert [x[:4] for x in got] == [(1, 0, 0, False), (2, 0, 0, False), (3, 0, 0, False), (4, 15, 15, False),
                                    (5, 15, 0, True), (6, 200_000, 200_000, False), (6, 200_000, 200_000, False)]
    assert got[4][4] == "Good text stands here and goes on for ten words."
    assert judge_quality(frame([])).count() == 0


def test_furniture_goes_and_sentences_about_the_same_things_stay(frame):
    # Made up: a recipe and a page's frame.
    recipe = ("Mix butter and sugar for the cookies until the dough is smooth.\nBake the cookies for ten minutes and let them cool.\n"
              "You can log in the times on paper, so that the next cookies turn out alike.")
    frame_lines = "We use cookies.\nLog in\nRead more about our cookie policy and the privacy policy\nSubscribe to our newsletter!"
    got = judge_quality(frame([(1, recipe), (2, frame_lines + "\n" + recipe)])).collect()
    assert [r.clean_text for r in got] == [recipe, recipe] and all(r.kept for r in got)
