"""Short-message text features: cleaning, statistics, vocabularies, n-grams, TF-IDF, splits and sampling.

Token work runs in Spark's own string and higher-order array functions
(``split``, ``filter``, ``transform``, ``aggregate``), so it stays in the JVM.
Vocabularies are top-k selections (a distributed take-ordered), and only
those bounded term lists are broadcast back to the messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estimark.functions.columns import uniform
from estimark.operators.matching import score_buckets
from estimark.operators.scan import value_at_rank
from estimark.sources.tables import read_table

# Stop words removed by the cleaner (fixed list of the message pipeline).
STOP_WORDS = ("a", "an", "the", "and", "or", "but", "if", "to", "of", "in", "on", "for", "with", "at", "from",
              "is", "are", "was", "be", "i", "you", "we", "they", "it", "my", "your", "our", "this", "that")

# Valence lexicon and spam keywords used by the lexicon scorer.
LEXICON = {"good": 1, "great": 2, "love": 2, "nice": 1, "happy": 2, "thanks": 1, "fine": 1,
           "sorry": -1, "tired": -1, "late": -1, "busy": -1, "no": -1, "not": -1}
KEYWORDS = ("free", "win", "prize", "claim", "cash", "urgent", "txt")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def _split_ws(c: Column) -> Column:
    return F.filter(F.split(c, r"\s+"), lambda t: t != "")


def clean_tokens(text: Column) -> Column:
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, r"[^\p{L}\p{Nd}\s]", " ")
    stops = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(_split_ws(stripped), lambda t: ~F.array_contains(stops, t))


def tokens_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    m = messages(spark, data_dir).where(F.col("text").isNotNull())
    return m.select("msg_id", "label", "sent_at", clean_tokens(F.col("text")).alias("tokens"))


def clean_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased words without punctuation, symbols or stop words, in order."""
    t = tokens_frame(spark, data_dir)
    return t.select("msg_id", "tokens", F.array_join("tokens", " ").alias("clean_text"))


def message_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character, word, sentence, stop-word, digit, mark and case counts per message."""
    m = messages(spark, data_dir).where(F.col("text").isNotNull())
    text = F.col("text")
    raw = _split_ws(text)
    stops = F.array(*[F.lit(w) for w in STOP_WORDS])

    def count_tokens(pred) -> Column:
        return F.size(F.filter(F.col("__tok"), pred)).cast("int")

    def count_chars(pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("int")
    s = m.select("msg_id", "text", raw.alias("__tok"))
    n_words = F.size("__tok").cast("int")
    title_re = r"^[^\p{L}]*\p{Lu}[^\p{L}]*(\p{Ll}[^\p{L}]*)*$"
    out = s.select(
        "msg_id",
        F.length(text).cast("int").alias("n_chars"),
        n_words.alias("n_words"),
        ((F.length(text) - F.length(F.regexp_replace(text, r"\. ", ""))) / 2 + 1).cast("int").alias("n_sentences"),
        count_tokens(lambda t: F.array_contains(stops, F.regexp_replace(F.lower(t), r"[^\p{L}]", ""))).alias("n_stop"),
        count_chars(r"\p{Nd}").alias("n_digits"),
        count_tokens(lambda t: t.startswith("#")).alias("n_hashtags"),
        count_tokens(lambda t: t.startswith("@")).alias("n_mentions"),
        count_chars("!").alias("n_exclaim"),
        count_chars(r"\?").alias("n_question"),
        count_tokens(lambda t: t.rlike(r"\p{L}") & ~t.rlike(r"\p{Ll}")).alias("n_upper"),
        count_tokens(lambda t: t.rlike(title_re)).alias("n_title"))
    return out.withColumn("stop_ratio", F.try_divide(F.col("n_stop").cast("double"), F.col("n_words"))) \
        .withColumn("upper_ratio", F.try_divide(F.col("n_upper").cast("double"), F.col("n_words")))


def ordered_rank(df: DataFrame, group: list[str], count_col: str, term_col: str) -> DataFrame:
    """1-based rank by ``count_col`` descending, then ``term_col`` ascending, within ``group``.

    Rows are bucketed by (count, first two characters of the term), which is
    compatible with the order; a running sum over the small bucket table gives
    each bucket's offset and a window inside the bucket ranks its terms.
    """
    b = df.withColumn("__pfx", F.substring(F.col(term_col), 1, 2))
    bt = b.groupBy(*group, count_col, "__pfx").agg(F.count(F.lit(1)).alias("__bn"))
    wo = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col("__pfx")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    bt = bt.withColumn("__off", F.coalesce(F.sum("__bn").over(wo), F.lit(0)))
    wi = Window.partitionBy(*group, count_col, "__pfx").orderBy(term_col)
    return b.join(bt, group + [count_col, "__pfx"]) \
        .withColumn("__rank", (F.col("__off") + F.row_number().over(wi)).cast("int")) \
        .drop("__pfx", "__bn", "__off")


def message_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus term counts and document counts with vocabulary ranks, overall and by label."""
    t = tokens_frame(spark, data_dir)
    groups = F.array(F.lit("all"), F.coalesce(F.col("label"), F.lit("unlabelled")))
    occ = t.select("msg_id", F.explode(groups).alias("label_group"), "tokens") \
        .select("msg_id", "label_group", F.explode("tokens").alias("term"))
    c = occ.groupBy("label_group", "term").agg(F.count(F.lit(1)).alias("count"),
                                               F.count_distinct("msg_id").alias("n_docs")) \
        .where(F.col("count") >= 2)
    r = ordered_rank(c, ["label_group"], "count", "term")
    return r.select("label_group", "term", F.col("count").cast("long").alias("count"),
                    F.col("n_docs").cast("long").alias("n_docs"), F.col("__rank").alias("vocab_id"))


def drop_rare_terms(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """Messages with the n rarest corpus words removed, order kept."""
    t = tokens_frame(spark, data_dir)
    counts = t.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("c"))
    rare = [r["term"] for r in counts.orderBy("c", "term").limit(n).collect()]
    arr = F.array(*[F.lit(w) for w in rare]) if rare else F.array().cast("array<string>")
    return t.select("msg_id", F.filter("tokens", lambda x: ~F.array_contains(arr, x)).alias("tokens"))


def message_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative and keyword token counts, rates and summed valence per message."""
    t = tokens_frame(spark, data_dir)
    lex = F.create_map(*[x for k, v in LEXICON.items() for x in (F.lit(k), F.lit(float(v)))])
    kw = F.array(*[F.lit(k) for k in KEYWORDS])
    vals = F.transform("tokens", lambda x: F.coalesce(F.element_at(lex, x), F.lit(0.0)))
    s = t.select("msg_id", F.size("tokens").alias("__n"), vals.alias("__v"),
                 F.size(F.filter("tokens", lambda x: F.array_contains(kw, x))).cast("int").alias("n_keyword"))
    s = s.select("msg_id", "__n", "n_keyword",
                 F.size(F.filter("__v", lambda v: v > 0)).cast("int").alias("n_pos"),
                 F.size(F.filter("__v", lambda v: v < 0)).cast("int").alias("n_neg"),
                 F.aggregate("__v", F.lit(0.0), lambda acc, v: acc + v).alias("valence"))

    def rate(c):
        return F.try_divide(F.col(c).cast("double"), F.col("__n").cast("double"))
    return s.select("msg_id", "n_pos", "n_neg", "n_keyword", rate("n_pos").alias("pos_rate"),
                    rate("n_neg").alias("neg_rate"), rate("n_keyword").alias("keyword_rate"), "valence")


#: Inflected words and their dictionary forms; other words stand for themselves.
DICTIONARY_FORMS = {"is": "be", "are": "be", "was": "be", "won": "win", "winner": "win", "selected": "select",
                    "guaranteed": "guarantee", "congratulations": "congratulation"}
WORD_CLASSES = {
    "noun": "time day week home dinner lunch coffee train bus phone message prize cash voucher congratulation".split(),
    "pronoun": "i you we they it who what".split(),
    "verb": "be have do get go come see say tell ask meet win claim select guarantee".split(),
    "adjective": "good great fine nice happy busy tired free urgent".split(),
    "adverb": "now soon later today really still maybe".split(),
}


def message_lemma_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary forms of every message's words, in order, and how many belong to each word class."""
    forms = F.create_map(*[F.lit(x) for pair in DICTIONARY_FORMS.items() for x in pair])
    words = _split_ws(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{Nd}\s]", " "))
    m = messages(spark, data_dir).where(F.col("text").isNotNull()).select("msg_id", F.transform(
        words, lambda w: F.coalesce(F.element_at(forms, w), w)).alias("lemmas"))
    count = lambda own: F.size(F.filter("lemmas", lambda w: w.isin(own)))
    return m.select("msg_id", "lemmas", *[count(own).alias(f"n_{name}") for name, own in WORD_CLASSES.items()])


def word_tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\w{2,}"), 0)


def _ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    m = messages(spark, data_dir).where(F.col("text").isNotNull()).select("msg_id", word_tokens(F.col("text")).alias("tk"))
    # adjacent pairs by zipping the token list with itself shifted by one; each side reads the
    # token array once, so the tokenizer is not re-run per pair after projections are merged
    n = F.size("tk")
    bigrams = F.when(n >= 2, F.zip_with(F.slice("tk", 1, n - 1), F.slice("tk", 2, n - 1),
                                        lambda a, b: F.concat(a, F.lit(" "), b))) \
        .otherwise(F.array().cast("array<string>"))
    return m.select("msg_id", F.concat("tk", bigrams).alias("terms"), "tk")


def _top_terms(occ: DataFrame, n: int) -> DataFrame:
    c = occ.groupBy("term").agg(F.count(F.lit(1)).alias("c"))
    return c.orderBy(F.col("c").desc(), F.col("term")).limit(n).select("term")


def message_ngram_counts(spark: SparkSession, data_dir: str, vocab: int = 1000) -> DataFrame:
    """Per-message counts of the most frequent unigrams and bigrams."""
    g = _ngrams(spark, data_dir)
    occ = g.select("msg_id", F.explode("terms").alias("term"))
    top = _top_terms(occ, vocab)
    return occ.join(F.broadcast(top), "term").groupBy("msg_id", "term").agg(
        F.count(F.lit(1)).cast("int").alias("count"))


def message_tfidf(spark: SparkSession, data_dir: str, vocab: int = 1000) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF weights over the most frequent words."""
    g = _ngrams(spark, data_dir)
    n_docs = g.count()
    occ = g.select("msg_id", F.explode("tk").alias("term"))
    top = _top_terms(occ, vocab)
    tf = occ.join(F.broadcast(top), "term").groupBy("msg_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    w = tf.join(F.broadcast(df_), "term").withColumn(
        "__w", F.col("tf") * (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1))
    norm = w.groupBy("msg_id").agg(F.sqrt(F.sum(F.col("__w") * F.col("__w"))).alias("__norm"))
    return w.join(norm, "msg_id").select("msg_id", "term", (F.col("__w") / F.col("__norm")).alias("weight"))


def message_chronological_split(spark: SparkSession, data_dir: str, train_share: float = 0.8,
                                folds: int = 5) -> DataFrame:
    """Time-ordered train/test split and five time-ordered folds of labelled messages.

    Positions come from a bucketed scan: order buckets by send time, a running
    count over the bucket table, and a window within each bucket.
    """
    m = messages(spark, data_dir).where(F.col("label").isNotNull()) \
        .select("msg_id", "sent_at", F.unix_micros("sent_at").cast("double").alias("__key"))
    n = m.count()
    b = score_buckets(m, "__key")
    bt = b.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__bn"))
    bt = bt.withColumn("__off", F.coalesce(F.sum("__bn").over(
        Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    wi = Window.partitionBy("__bucket").orderBy("sent_at", "msg_id")
    pos = b.join(bt, "__bucket").withColumn("pos", F.col("__off") + F.row_number().over(wi))
    n_train = int(train_share * n)
    return pos.select("msg_id", F.when(F.col("pos") <= n_train, "train").otherwise("test").alias("split"),
                      F.floor(folds * (F.col("pos") - 1) / F.lit(n)).cast("int").alias("fold"))


def message_class_rebalance(spark: SparkSession, data_dir: str, seed: int = 5) -> DataFrame:
    """All spam plus an equal-size uniform sample of ham, with balanced class weights."""
    m = messages(spark, data_dir).where(F.col("label").isNotNull()).select("msg_id", "label")
    counts = {r["label"]: r["n"] for r in m.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_spam, n_ham = counts.get("spam", 0), counts.get("ham", 0)
    total = sum(counts.values())
    weights = F.create_map(*[x for k, v in counts.items() for x in (F.lit(k), F.lit(total / (2.0 * v)))])
    keep_ham = min(n_ham, n_spam)
    ham = m.where(F.col("label") == "ham").withColumn("__u", uniform("msg_id", salt=f"rebalance{seed}"))
    if keep_ham < n_ham and keep_ham > 0:
        cut = value_at_rank(ham, "__u", keep_ham - 1)
        ham = ham.where(F.col("__u") <= F.lit(cut))
    elif keep_ham == 0:
        ham = ham.limit(0)
    out = m.where(F.col("label") != "ham").unionByName(ham.drop("__u"))
    return out.select("msg_id", "label", F.element_at(weights, F.col("label")).alias("weight"))


def _question_words(c: Column) -> Column:
    stripped = F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{Nd}\s]", " ")
    return _split_ws(stripped)


def duplicate_question_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-overlap and length features of question pairs for duplicate detection."""
    q = read_table(spark, data_dir, "question_pairs")
    t = q.select("pair_id", "is_duplicate", _question_words(F.col("question1")).alias("w1"),
                 _question_words(F.col("question2")).alias("w2"),
                 F.length(F.trim(F.coalesce("question1", F.lit("")))).alias("l1"),
                 F.length(F.trim(F.coalesce("question2", F.lit("")))).alias("l2"))
    a, b = F.array_distinct("w1"), F.array_distinct("w2")
    common = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b)
    union = F.size(F.array_union(a, b))
    first_eq = (F.size("w1") > 0) & (F.size("w2") > 0) & (F.element_at("w1", 1) == F.element_at("w2", 1))
    last_eq = (F.size("w1") > 0) & (F.size("w2") > 0) & (F.element_at("w1", -1) == F.element_at("w2", -1))
    return t.select(
        "pair_id", common.cast("int").alias("common_words"), total.cast("int").alias("total_words"),
        F.when(total > 0, 2 * common / total).otherwise(0.0).alias("shared_ratio"),
        F.when(union > 0, common / union).otherwise(0.0).alias("jaccard"),
        ((F.col("l1") - F.col("l2")) * (F.col("l1") - F.col("l2"))).cast("long").alias("char_diff_sq"),
        ((F.size("w1") - F.size("w2")) * (F.size("w1") - F.size("w2"))).cast("long").alias("word_diff_sq"),
        F.coalesce(first_eq, F.lit(False)).alias("same_first"), F.coalesce(last_eq, F.lit(False)).alias("same_last"),
        F.col("is_duplicate").cast("int").alias("is_duplicate"))


def context_pairs(spark: SparkSession, data_dir: str, window: int = 2, pad: str = "<pad>") -> DataFrame:
    """Context words within two positions of each centre word, right-padded to a fixed width."""
    t = tokens_frame(spark, data_dir)
    ex = t.select("msg_id", "tokens", F.posexplode("tokens").alias("position", "centre"))
    n = F.size("tokens")
    offsets = [o for o in range(-window, window + 1) if o != 0]
    picks = F.array(*[F.when((F.col("position") + o >= 0) & (F.col("position") + o < n),
                             F.element_at("tokens", F.col("position") + o + 1)) for o in offsets])
    ctx = F.filter(picks, lambda x: x.isNotNull())
    padded = F.concat(ctx, F.array_repeat(F.lit(pad), F.lit(len(offsets)) - F.size(ctx)))
    return ex.select("msg_id", F.col("position").cast("int").alias("position"), "centre", padded.alias("context"))


# Reference SQL (DuckDB dialect) for the chronological split.
CHRONOLOGICAL_SPLIT_SQL = """
WITH m AS (SELECT msg_id, sent_at FROM messages WHERE label IS NOT NULL),
r AS (SELECT msg_id, row_number() OVER (ORDER BY sent_at, msg_id) AS pos, count(*) OVER () AS n FROM m)
SELECT msg_id, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split,
       CAST(floor(5.0 * (pos - 1) / n) AS INTEGER) AS fold
FROM r
"""
