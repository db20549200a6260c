"""Filter documents by their perplexity under a language model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm import kneser_ney
from draftlens.llm.frames import anti_join
from draftlens.operators.joins import null_safe_join
from draftlens.workspace import stored, temporary_stages

# Approximate amount of text sampled to identify the model's hot shards.
_PROBE_BYTES = 16 << 20
# Score a large corpus in multiple passes to limit how much data is shuffled at once.
_PASSES, _LEAST_PASS_BYTES = 6, 16 << 20
_HASH_BUCKETS = 1 << 40


@dataclass(frozen=True)
class PerplexityFilter:
    """Filter documents with an ``order``-gram Kneser-Ney model and per-language thresholds.

    All distinct trusted texts are used, split by hash: the ``held_out`` fraction calibrates the
    thresholds and the rest trains the model. Every task holds the model's vocabulary in memory.
    Set ``max_training_bytes`` for a smaller model, which increases the held-out fraction.

    A language's threshold is ``margin`` times the perplexity ``quantile`` of its held-out trusted
    documents, shrunk towards a prior with a weight of ``prior_documents`` documents. The prior
    assumes that the best ``sound_share`` of the language's distinct texts are clean, and adds the
    gap between that percentile and ``quantile``, pooled over trusted documents in all languages.
    Held-out trusted documents cap the prior, regardless of how much text is low quality. A language
    with no such documents is marked as not ``calibrated``.

    Every document is scored in full. A single rare word, such as an address, can multiply the
    perplexity of a short text, so ``allowance`` nats (roughly the cost of one such word) are
    subtracted from each text's negative log-likelihood.
    """

    order: int = 3
    max_training_bytes: int | None = None
    held_out: float = 0.25
    quantile: float = 0.99
    margin: float = 2.0
    prior_documents: int = 5
    sound_share: float = 0.2
    allowance: float = 20.0

    def judge(self, docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``perplexity``, ``limit`` and ``kept`` for each input row.

        ``lenient_perplexity`` has the allowance applied and is the value compared with ``limit``.
        ``trusted_ids`` lists the ``doc_id`` of high-quality documents. Null, duplicate and unknown
        ids are tolerated. If it is empty, the model is uniform.

        Texts that are null or have no words get a null perplexity and are rejected. Each text is
        split into n-grams in a single task, regardless of length. The threshold is inclusive. A
        null ``lang`` is treated as a separate language. Identical texts in the same language get
        the same result, regardless of id. Other columns are not read. Empty input returns no rows.
        """
        return self._verdicts(docs, trusted_ids).drop("key")

    def apply(self, docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
        """Return the input rows that :meth:`judge` marks as kept, unchanged."""
        lang_hash = F.xxhash64("lang")
        rejected = self._verdicts(docs, trusted_ids).filter("NOT kept")
        rejected = stored(
            rejected.select("key", lang_hash.alias("language")).distinct()
        )
        return anti_join(
            docs, {"key": F.xxhash64("text"), "language": lang_hash}, rejected
        )

    def training_share(self, trusted_bytes: int) -> float:
        """Return the fraction of trusted text to use for training, given its total size."""
        if self.max_training_bytes is None:
            return 1 - self.held_out
        return min(1 - self.held_out, self.max_training_bytes / trusted_bytes)

    def _verdicts(self, docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
        texts = docs.select("doc_id", "lang", "text", F.xxhash64("text").alias("key"))
        has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
        with temporary_stages(docs.sparkSession) as keep:
            trusted_ids = stored(
                trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
            )
            doc_sizes = texts.select(
                "doc_id", "lang", "key", F.octet_length("text").alias("size")
            )
            metadata = stored(doc_sizes.join(trusted_ids, "doc_id", "left"))
            sizes = metadata.selectExpr(
                "sum(size)", "sum(size) FILTER (WHERE trusted)"
            ).first()
            total_bytes, trusted_bytes = (size or 1 for size in sizes)

            in_train_split = (
                F.pmod("key", F.lit(_HASH_BUCKETS))
                < self.training_share(trusted_bytes) * _HASH_BUCKETS
            )
            # Select one id per text so that deduplication can reuse the join's shuffle.
            by_text = metadata.filter(F.col("trusted") & in_train_split).groupBy("key")
            train_ids = stored(by_text.agg(F.min("doc_id").alias("doc_id")))
            train_docs = texts.filter(in_train_split & has_words).join(
                train_ids, ["key", "doc_id"], "left_semi"
            )
            model = kneser_ney.train(train_docs.drop("lang").distinct(), self.order)

            non_blank = texts.filter(has_words)
            replicas = kneser_ney.estimate_shard_replicas(
                non_blank, model, min(1.0, _PROBE_BYTES / total_bytes)
            )
            num_passes = min(_PASSES, 1 + total_bytes // _LEAST_PASS_BYTES)
            scores = kneser_ney.log_perplexities(non_blank, model, replicas, num_passes)
            scored = stored(metadata.join(scores, "key", "left"))
            thresholds = stored(self._limits(scored, in_train_split))
            lenient_perplexity = F.exp(
                F.col("log_perplexity") - self.allowance / F.col("tokens")
            )
            with_thresholds = null_safe_join(scored, thresholds, ["lang"], "left")
            return keep(
                with_thresholds.withColumn(
                    "lenient_perplexity", lenient_perplexity
                ).selectExpr(
                    "doc_id",
                    "lang",
                    "key",
                    "exp(log_perplexity) AS perplexity",
                    "lenient_perplexity",
                    "limit",
                    "calibrated",
                    "coalesce(lenient_perplexity <= limit, false) AS kept",
                )
            )

    def _limits(self, scored: DataFrame, in_train_split: Column) -> DataFrame:
        # An exact percentile buffers every distinct value, so round to bound its memory use.
        rounded = scored.withColumn("value", F.round("log_perplexity", 3))
        held_out = rounded.filter(
            F.col("trusted") & ~in_train_split & F.col("value").isNotNull()
        )
        lang_stats = stored(
            held_out.groupBy("lang").agg(
                F.count("*").alias("n"),
                F.percentile("value", self.sound_share).alias("low"),
                F.percentile("value", self.quantile).alias("top"),
            )
        )
        quantile_gap = F.percentile(F.col("value") - F.col("low"), self.quantile)
        pooled_stats = null_safe_join(held_out, lang_stats, ["lang"], "left").agg(
            F.median("value"), quantile_gap
        )
        pooled_median, pooled_gap = pooled_stats.first()

        # Scores on training texts are biased low, so replace them with the held-out median.
        used_in_training = F.bool_or(
            F.col("trusted") & in_train_split & F.col("value").isNotNull()
        )
        distinct_texts = rounded.groupBy("lang", "key", "value").agg(
            used_in_training.alias("learnt")
        )
        debiased = F.when(F.col("learnt"), F.lit(pooled_median)).otherwise(
            F.col("value")
        )
        baseline = F.coalesce(
            *(F.percentile(value, self.sound_share) for value in (debiased, "value"))
        )
        lang_baselines = distinct_texts.groupBy("lang").agg(baseline.alias("sound"))

        prior = F.least("sound", "top") + (pooled_gap or 0.0)
        weight = F.col("n") / (F.col("n") + self.prior_documents)
        shrunk_quantile = prior + F.coalesce(
            weight * (F.col("top") - prior), F.lit(0.0)
        )
        return null_safe_join(lang_baselines, lang_stats, ["lang"], "left").select(
            "lang",
            (self.margin * F.exp(shrunk_quantile)).alias("limit"),
            F.col("n").isNotNull().alias("calibrated"),
        )
