"""Named queries that run each operator with its production settings on the tables in a corpus folder."""

from itertools import cycle
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    posexplode,
    sha2,
    when,
)

from voltyard.llm.chat import ChatFormat, compute_window_digests
from voltyard.llm.compression_classifier import ACCEPT_THRESHOLD, CompressionClassifier
from voltyard.llm.embedding_dedup import EmbeddingDeduplicator
from voltyard.llm.encoding import get_tokenizer_path
from voltyard.llm.jaccard_join import JaccardJoin
from voltyard.llm.language_id import LanguageIdentifier, TextModel
from voltyard.llm.mixing import CorpusMix, SizedCorpus
from voltyard.llm.packing import pack_documents
from voltyard.llm.prefix_trie import PrefixTrie, compute_terminal_digests
from voltyard.llm.quality_rules import VERDICT_FIELDS, QualityRules
from voltyard.llm.sharding import assign_shards
from voltyard.llm.style_tree import extract_main_text
from voltyard.llm.token_counts import UnigramModel, count_tokens
from voltyard.llm.training import held_out
from voltyard.llm.whitening import Whitening, identity_error, quantize
from voltyard.session import materialize

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
WHITENED_COMPONENTS = 8
NUM_SHARDS = 16

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}')"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_classifier(spark: SparkSession, folder: str) -> CompressionClassifier:
    return CompressionClassifier.fit(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def train_quality_rules(spark: SparkSession, folder: str) -> QualityRules:
    return QualityRules.fit(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def build_default_mix(docs: DataFrame) -> CorpusMix:
    """Build a mix the size of the corpus, assigning the weights 1, 2, 3 to the sources in round-robin order."""
    corpus = SizedCorpus(docs)
    return CorpusMix(corpus, dict(zip(corpus.sizes, cycle(SOURCE_WEIGHTS))))


def build_training_segments(docs: DataFrame) -> DataFrame:
    """Pack documents into 4096-token sequences and return each segment with its token ``ids`` and their checksum."""
    segments = pack_documents(
        docs, get_tokenizer_path(TRAINING_TOKENIZER), EOS_TOKEN_ID
    ).withColumn("ids_crc32", crc32("ids"))
    position_cols = ("sequence_id", "offset", "doc_position")
    return segments.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *position_cols, "ids"
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations into training windows and compute each conversation's digest from those windows."""
    return compute_window_digests(
        ChatFormat(get_tokenizer_path(TRAINING_TOKENIZER)).windows(conversations)
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's statistics and a digest of the conversations ending there, by minimum ``conv_id`` and depth."""
    nodes = trie.nodes.join(compute_terminal_digests(trie.ends), "node", "left")
    terminal_digest = coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256")
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        terminal_digest,
    )


def build_whitening_report(vectors: DataFrame) -> DataFrame:
    """Return one row per integer ``embedding`` and leading component, with metrics for validating the fit.

    ``deviation`` overflows a long at a few million vectors; it is then null and ``wide_deviation`` holds the value.
    """
    vectors = materialize(vectors.select("vec_id", "embedding"))
    model = Whitening.fit(vectors, WHITENED_COMPONENTS)
    as_long = col("deviation").try_cast("long")
    deviation_cols = as_long.alias("deviation"), when(
        as_long.isNull(), col("deviation")
    ).alias("wide_deviation")
    whitened = materialize(
        model.apply(vectors).select("vec_id", *deviation_cols, "whitened")
    )
    explained_ratios = lit(model.explained.tolist()).cast("array<double>")
    return whitened.select(
        "*", posexplode(explained_ratios).alias("place", "explained")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.scatter.count).cast("long").alias("n"),
        "deviation",
        col("whitened")[col("place")].alias("whitened"),
        "explained",
        lit(identity_error(whitened, len(model.variances))).alias("identity_error"),
        "wide_deviation",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label."""
    return EmbeddingDeduplicator().groups(read_table(spark, folder, "embeddings"))


EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
      AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION SELECT other_id, origin FROM reached JOIN links USING (vec_id) WHERE origin < other_id)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    model = UnigramModel.from_sentencepiece(get_tokenizer_path(COUNTING_TOKENIZER))
    return count_tokens(read_table(spark, folder, "documents"), model).select(
        "doc_id", "n_tokens", "n_pre_tokens"
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each page (``page_id``) and document (``doc_id``), training on non-holdout documents."""
    docs = read_table(spark, folder, "documents")
    identifier = LanguageIdentifier(TextModel.fit(docs.filter(~held_out())))
    page_evidence = identifier.page_evidence(read_table(spark, folder, "pages"))
    predictions = identifier.fuse(
        identifier.document_evidence(docs).unionByName(
            page_evidence, allowMissingColumns=True
        )
    )
    return predictions.select(
        "doc_id", "page_id", "lang", "confidence", "text_lang", "declared", "host"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality by comparing how well it compresses with high- and low-quality text."""
    scored_df = train_classifier(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    predicted = (col("score") >= ACCEPT_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "advantage",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the trained model."""
    return (
        train_quality_rules(spark, folder)
        .judge(read_table(spark, folder, "documents"))
        .select("doc_id", *VERDICT_FIELDS)
    )


TEXT_STATISTICS_SQL = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words FROM documents),
windows AS (SELECT doc_id, place, words[place:place + 2] AS phrase
            FROM (SELECT *, unnest(range(1, len(words) - 1)) AS place FROM texts)
            QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS covered FROM windows, range(3) steps(step) GROUP BY ALL),
counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words
    FROM (SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
          FROM texts)
    LEFT JOIN repeats USING (doc_id))
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counts
"""


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages"))


def chat_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return ChatFormat(get_tokenizer_path(TRAINING_TOKENIZER)).windows(
        read_table(spark, folder, "conversations")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return build_training_segments(read_table(spark, folder, "documents")).drop("ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the default mix samples from each document."""
    return build_default_mix(read_table(spark, folder, "documents")).report()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return JaccardJoin().groups(read_table(spark, folder, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (own ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
          FROM (SELECT doc_id, {_WORDS_SQL} AS words
                FROM (SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents)))
    WINDOW own AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY ALL HAVING 100 * count(*) >= 75 * (min(a.n_shingles + b.n_shingles) - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Report shared conversation prefixes and the number of words that deduplicating them would save."""
    return build_trie_report(PrefixTrie(read_table(spark, folder, "conversations")))


# Completes a WITH statement that defines a ``steps`` CTE: one depth-0 row per conversation plus one row per turn.
# Each node is attributed to its minimum conv_id, so a subtree's total is the sum over its conversations' later steps.
TRIE_OF_STEPS_SQL = f"""
paths AS (
    SELECT conv_id, depth, len({_WORDS_SQL}) AS words, depth = max(depth) OVER own AS is_last,
           sha256(string_agg(sha256(role) || sha256(text), '') OVER (own ORDER BY depth)) AS node
    FROM steps WINDOW own AS (PARTITION BY conv_id)),
shared AS (
    SELECT *, min(conv_id) OVER alike AS first_id, count(*) OVER alike AS n_convs,
           bool_and(is_last) OVER alike AS is_leaf, (conv_id IS NOT DISTINCT FROM first_id)::INT AS counts
    FROM paths WINDOW alike AS (PARTITION BY node)),
below AS (
    SELECT *, lead(first_id) OVER upwards AS parent_conv_id, lag(counts, 1, 0) OVER upwards AS children,
           sum(counts * is_leaf::INT) OVER upwards AS leaves, sum(counts * (n_convs - 1) * words) OVER upwards AS saved
    FROM shared WINDOW upwards AS (PARTITION BY conv_id ORDER BY depth DESC))
SELECT first_id AS conv_id, depth, parent_conv_id, n_convs, sum(children)::BIGINT AS n_children,
       sum(leaves)::BIGINT AS n_leaves, sum(saved)::BIGINT AS saved_tokens,
       sha256(coalesce(string_agg(below.conv_id, ',' ORDER BY below.conv_id) FILTER (is_last), '')) AS ends_sha256
FROM below GROUP BY node, first_id, depth, parent_conv_id, n_convs
"""

CONVERSATION_TRIE_SQL = f"""
WITH steps AS (
    SELECT conv_id, role, text, row_number() OVER (
        PARTITION BY conv_id ORDER BY turn NULLS FIRST, sha256(strlen(role) || ':' || role || text)) AS depth
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    UNION ALL SELECT DISTINCT conv_id, '', '', 0 FROM conversations),
{TRIE_OF_STEPS_SQL}"""


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's whitened coordinates along the top eight principal components."""
    return build_whitening_report(quantize(read_table(spark, folder, "embeddings")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in one of 16 shards, balanced by row count and stratified by source."""
    text = coalesce("text", lit("")).cast("binary")
    size = (length(text).cast("long") + 1).alias("size")
    checksum = crc32(text).alias("text_crc32")
    sharded_df = assign_shards(
        read_table(spark, folder, "documents").select(
            "doc_id", "source", size, checksum
        ),
        NUM_SHARDS,
    )
    # Shards are balanced by row count. Changing the shard count recomputes all assignments, so grown_shard is null.
    balance_by = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


SHARD_PLACES_SQL = f"""
WITH drawn AS (
    SELECT doc_id, source, strlen(coalesce(text, '')) + 1 AS size, md5('0:' || doc_id) AS draw FROM documents),
spaced AS (
    SELECT *, (row_number() OVER (own ORDER BY draw) - 0.5::DOUBLE) / count(*) OVER own AS fraction
    FROM drawn WINDOW own AS (PARTITION BY source)),
cut AS (
    SELECT *, ((row_number() OVER (ORDER BY fraction, draw) - 1) * {NUM_SHARDS} // count(*) OVER ())::INT AS shard
    FROM spaced)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY fraction, draw) - 1 AS slot FROM cut
"""

QUERIES = (
    embedding_groups,
    token_counts,
    languages,
    quality_scores,
    quality_verdicts,
    main_texts,
    chat_windows,
    packed_pieces,
    source_mix,
    near_duplicate_groups,
    conversation_trie,
    whitened_embeddings,
    document_shards,
)
