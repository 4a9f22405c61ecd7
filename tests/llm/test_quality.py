"""Quality rules against a plain computation on small made-up texts and the test tables."""

import re

import pytest
from sqlcheck import data_dir

from wardstat.llm import quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    """The same measures, word by word."""
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), failed)


def check(df):
    rows = quality.assess(df).collect()
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == measures(r.text), r.doc_id
        assert not (r.base_failed and r.kept)
    return {r.doc_id: r for r in rows}


def test_measures_of_odd_texts(spark):
    # Made-up texts: null, empty, white space only, repeats that overlap, unusual spaces, one long word.
    texts = [None, "", " \n\t ", "a b c d e a b c d e a b c d e", "x " * 40, "a b c d e f g h i j",
             "one\none\n\n\none two\r\none", "z" * 50_000, "😀 é ß " * 7, " lead and trail \n", "w%d " * 3,
             " ".join(f"w{i % 700}" for i in range(30_000))]
    rows = check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert len(rows) == len(texts)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_measures_of_documents(spark, scale):
    check(spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text"))


def test_bad_lines_go_and_documents_that_lose_too_much_are_rejected(spark):
    prose = "The ward was quiet that morning, and the nurse read the chart twice before the round."
    # Made-up page furniture.
    menu = "Home | News | Contact | About | Search | Login | Help | Jobs | Shop"
    texts = [f"{prose}\n{menu}", f"{menu}\n{menu} 2\n{menu} 3\nA short line."]
    rows = check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert rows[0].clean_text == prose and rows[0].kept
    assert not rows[1].kept


def test_clean_documents_are_kept_and_noise_is_not(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = (quality.assess_documents(spark, folder).join(labels, "doc_id").where("n_words >= 10")
            .groupBy("quality").pivot("kept", [True, False]).count().fillna(0).collect())
    share = {r.quality: r["true"] / (r["true"] + r["false"]) for r in rows}
    assert share[1] > 0.98
    assert share[0] < 0.1


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "a b", "x", 3)], "doc_id long, text string, kept string, n_words int")
    assert quality.assess(df).count() == 1
    assert quality.assess(df.limit(0)).collect() == []


def test_sentences_of_other_scripts_end_too(spark):
    hindi = "यह एक लंबा वाक्य है जिसमें बहुत सारे अलग शब्द हैं और जो ठीक से समाप्त होता है।"
    urdu = "کیا یہ ایک لمبا جملہ ہے جس میں بہت سے الگ الفاظ ہیں اور جو ٹھیک طرح ختم ہوتا ہے؟"
    df = spark.createDataFrame([(1, hindi), (2, urdu), (3, hindi[:-1])], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality.assess(df).collect()} == {1: True, 2: True, 3: False}
