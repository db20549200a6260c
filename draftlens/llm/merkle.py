"""Document fingerprints as Merkle trees with three levels: root, sections and paragraphs.

Equal roots mean equal texts. When roots differ, only sections with different digests are traversed,
and their paragraphs locate the edit. Two versions of a corpus can therefore be compared from their
trees alone, even after the original text has been deleted.

A paragraph is a line. A section ends at a blank line, and also at about every eighth paragraph,
chosen by its digest (content-defined chunking). Texts without blank lines therefore still have
sections, and inserting a paragraph affects only its own section.

Each paragraph also stores a short hash per sentence. These locate edits within changed paragraphs
but do not contribute to any digest. Everything uses built-in expressions, the cost is dominated by
sorting the nodes, and each document is processed within a single row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm.frames import let, temp_column_name
from draftlens.operators.joins import union_by_name
from draftlens.operators.ranking import keep_first
from draftlens.workspace import stored

# An eighth of all hexadecimal digests sort before this.
_BOUNDARY_DIGESTS = "2"
# A sentence includes its terminators and trailing spaces, so the matches cover the whole text.
_SENTENCE_TERMINATORS = ".!?。！？"
_SENTENCE = f"(?:[^{_SENTENCE_TERMINATORS}]++[{_SENTENCE_TERMINATORS}]*+|[{_SENTENCE_TERMINATORS}]++) *+"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and :func:`merkle_tree`, without a shuffle.

    Null text is treated as empty, giving one empty paragraph. A long text is hashed in one task.
    Null ids, duplicate ids and duplicate rows are preserved, other columns are not read, and empty
    input returns no rows.
    """
    trees = docs.select("doc_id", merkle_tree(F.col("text")).alias("tree"))
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def compare_texts(df: DataFrame, other_cols: Sequence[str]) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_cols``.

    Adds ``fingerprint`` and, for each other column, ``<name>_fingerprint`` and ``<name>_diff`` (see
    :func:`compare_trees`). Existing columns with these names are overwritten and all others are
    preserved. Null text is treated as empty, and rows are processed independently.
    """
    tree_cols = {name: temp_column_name() for name in ("text", *other_cols)}
    with_trees = df.withColumns(
        {col: merkle_tree(F.col(name)) for name, col in tree_cols.items()}
    )
    base_tree = F.col(tree_cols["text"])
    output_cols = {"fingerprint": base_tree["root"]}
    for name in other_cols:
        output_cols[f"{name}_fingerprint"] = F.col(tree_cols[name])["root"]
        output_cols[f"{name}_diff"] = compare_trees(base_tree, F.col(tree_cols[name]))
    return with_trees.withColumns(output_cols).drop(*tree_cols.values())


def compare_roots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify the change to each ``doc_id`` between two outputs of :func:`fingerprint_documents`.

    ``status`` is ``unchanged``, ``edited``, ``added`` or ``removed``, based on ``old_root`` and
    ``new_root``. Trees are not read. Rows with a null id cannot be matched and are dropped.
    Duplicate ids are deduplicated by keeping the smallest fingerprint.
    """
    roots = union_by_name(
        version.selectExpr("doc_id", f"fingerprint AS {name}").filter(
            "doc_id IS NOT NULL"
        )
        for name, version in (("old_root", before), ("new_root", after))
    )
    status_expr = """
        CASE WHEN old_root IS NULL THEN 'added' WHEN new_root IS NULL THEN 'removed'
             WHEN old_root = new_root THEN 'unchanged' ELSE 'edited' END AS status"""
    pairs = roots.groupBy("doc_id").agg(
        F.expr("min(old_root) AS old_root"), F.expr("min(new_root) AS new_root")
    )
    return pairs.selectExpr("doc_id", status_expr, "old_root", "new_root")


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``status`` from :func:`compare_roots`, plus the edit locations.

    Unchanged and edited documents include the fields of :func:`compare_trees`. Roots are compared
    first, and only the trees of edited documents are joined. As long as Spark can broadcast the
    edited ids, no other trees are shuffled.
    """
    roots = stored(compare_roots(before, after))
    edited = stored(roots.filter("status = 'edited'").select("doc_id"))

    def get_edited_trees(df: DataFrame, alias: str) -> DataFrame:
        deduped = keep_first(
            df.join(edited, "doc_id", "left_semi"), ["doc_id"], ["fingerprint"]
        )
        return deduped.selectExpr("doc_id", f"tree AS {alias}")

    diff = compare_trees(F.col("old"), F.col("new")).alias("diff")
    pairs = get_edited_trees(before, "old").join(
        get_edited_trees(after, "new"), "doc_id"
    )
    edited_diffs = pairs.select("doc_id", F.lit("edited").alias("status"), diff)
    diff_type = edited_diffs.schema["diff"].dataType
    empty_diff = F.struct(F.lit(1.0), *(F.array() for _ in diff_type.fields[1:])).cast(
        diff_type
    )
    other_diffs = roots.filter("status != 'edited'").select(
        "doc_id", "status", F.when(F.col("status") == "unchanged", empty_diff)
    )
    return edited_diffs.union(other_diffs).select(
        "doc_id", "status", F.inline(F.array("diff"))
    )


def merkle_tree(text: Column) -> Column:
    """Build a struct of the text's ``root`` digest, ``size`` and ``sections``.

    A section has a ``digest`` and ``paragraphs``. A paragraph has a ``digest``, a zero-based
    ``number``, a ``size`` and ``sentences``. A sentence has a 64-bit ``digest``, its ``paragraph``,
    its ``number`` within that paragraph and a ``size``. Sizes are in code points, plus one for each
    paragraph terminator.
    """
    text = F.coalesce(text, F.lit(""))

    def build_leaf(paragraph: Column, number: Column) -> Column:
        size = F.length(paragraph).cast("long") + 1
        sentences = _sentence_nodes(paragraph, number)
        return _node("p", paragraph, number=number, size=size, sentences=sentences)

    def build_section(paragraphs: Column) -> Column:
        return _node("s", F.array_join(paragraphs["digest"], ""), paragraphs=paragraphs)

    def is_section_end(paragraph: Column, _: Column) -> Column:
        return (paragraph["size"] == 1) | (paragraph["digest"] < _BOUNDARY_DIGESTS)

    def build_tree(sections: Column) -> Column:
        return F.struct(
            _digest("r", F.array_join(sections["digest"], "")).alias("root"),
            (F.length(text).cast("long") + 1).alias("size"),
            sections.alias("sections"),
        )

    leaves = F.transform(F.split(text, "\n"), build_leaf)
    return let(
        F.transform(_split_into_runs(leaves, is_section_end), build_section), build_tree
    )


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two trees into a struct of their ``likeness`` and the removed and added content.

    ``removed`` and ``added`` list paragraph ranges by ``first`` and ``last`` number in the old and
    new text respectively. ``removed_sentences`` and ``added_sentences`` list the changes within
    them by ``paragraph`` and ``number``. Duplicate nodes are matched in order, so the later ones
    are reported as changes.

    ``likeness`` is the fraction of the combined text size in shared subtrees, with each root
    counting as one extra code point. It is 1 only for equal texts, just below 1 if paragraphs or
    sentences were only reordered, and 0 if the texts have none in common.
    """

    def diff_children(sides: Column, child_field: str) -> Column:
        return _unmatched_nodes(
            F.transform(sides, lambda nodes: F.flatten(nodes[child_field]))
        )

    def build_diff(paragraphs: Column, sentences: Column) -> Column:
        sizes = F.flatten(sentences)["size"]
        changed_size = F.aggregate(sizes, F.lit(2).cast("long"), lambda acc, x: acc + x)
        ratio = F.when(
            roots_differ, changed_size / (old["size"] + new["size"] + 2)
        ).otherwise(0.0)
        return F.struct(
            (1 - ratio).alias("likeness"),
            _spans(paragraphs[0]).alias("removed"),
            _spans(paragraphs[1]).alias("added"),
            _sentence_positions(sentences[0]).alias("removed_sentences"),
            _sentence_positions(sentences[1]).alias("added_sentences"),
        )

    def diff_paragraphs(paragraphs: Column) -> Column:
        return let(
            diff_children(paragraphs, "sentences"), partial(build_diff, paragraphs)
        )

    roots_differ = old["root"] != new["root"]
    sections = _unmatched_nodes(F.array(old["sections"], new["sections"]))
    changed_sections = F.when(roots_differ, sections).otherwise(
        F.array(F.array(), F.array())
    )
    return let(diff_children(changed_sections, "paragraphs"), diff_paragraphs)


def _digest(level: str, content: Column) -> Column:
    """Hash ``content`` with a level prefix, so a paragraph cannot collide with a digest list."""
    return F.sha2(F.concat(F.lit(level), content), 256)


def _node(level: str, content: Column, **fields: Column) -> Column:
    extra_cols = (value.alias(name) for name, value in fields.items())
    return F.struct(_digest(level, content).alias("digest"), *extra_cols)


def _sentence_nodes(paragraph: Column, paragraph_number: Column) -> Column:
    def build_sentence(text: Column, number: Column) -> Column:
        return F.struct(
            F.xxhash64(text).alias("digest"),
            paragraph_number.alias("paragraph"),
            number.alias("number"),
            F.length(text).alias("size"),
        )

    with_newline = F.concat(paragraph, F.lit("\n"))
    return F.transform(
        F.regexp_extract_all(with_newline, F.lit(_SENTENCE), 0), build_sentence
    )


def _unmatched_nodes(sides: Column) -> Column:
    """Match two node lists one-to-one by digest and return the unmatched nodes of each, in order.

    Both lists share one sort, which is skipped if they have no digest in common. Positions in the
    first list are negative indices, which distinguishes them from positions in the second.
    """

    def find_unmatched(group: Column) -> Column:
        def slice_excess(n_old: Column) -> Column:
            n_new = F.size(group) - n_old
            n_skipped = F.when(n_old > n_new, n_new).otherwise(2 * n_old)
            return F.slice(group["place"], n_skipped + 1, F.abs(n_old - n_new))

        excess = let(F.size(F.filter(group["place"], lambda i: i < 0)), slice_excess)
        return F.when(F.size(group) == 1, group["place"]).otherwise(excess)

    def drop_matched(node_lists: Column) -> Column:
        old, new = node_lists[0], node_lists[1]

        def build_entry(digest: Column, i: Column) -> Column:
            return F.struct(digest.alias("digest"), (i - F.size(old)).alias("place"))

        def get_nodes(positions: Column) -> Column:
            return F.array(
                F.transform(
                    F.filter(positions, lambda i: i < 0), lambda i: F.element_at(old, i)
                ),
                F.transform(F.filter(positions, lambda i: i >= 0), lambda i: new[i]),
            )

        entries = F.sort_array(
            F.transform(F.concat(old["digest"], new["digest"]), build_entry)
        )
        groups = _split_into_runs(
            entries, lambda prev, curr: prev["digest"] != curr["digest"]
        )
        unmatched = let(
            F.sort_array(F.flatten(F.transform(groups, find_unmatched))), get_nodes
        )
        return F.when(
            F.arrays_overlap(old["digest"], new["digest"]), unmatched
        ).otherwise(node_lists)

    return let(sides, drop_matched)


def _sentence_positions(sentences: Column) -> Column:
    return F.transform(
        sentences, lambda sentence: sentence.dropFields("digest", "size")
    )


def _spans(paragraphs: Column) -> Column:
    runs = _split_into_runs(paragraphs["number"], lambda prev, curr: curr > prev + 1)
    return F.transform(
        runs,
        lambda run: F.struct(
            run[0].alias("first"), F.element_at(run, -1).alias("last")
        ),
    )


def _split_into_runs(
    items: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array between each pair of adjacent elements for which ``is_boundary`` is true."""

    def split(values: Column) -> Column:
        def slice_run(starts: Column, i: Column) -> Column:
            stop = F.coalesce(F.get(starts, i + 1), F.size(values))
            return F.slice(values, starts[i] + 1, stop - starts[i])

        offsets = F.transform(
            values,
            lambda item, i: F.when(
                (i == 0) | is_boundary(F.get(values, i - 1), item), i
            ),
        )
        offsets = F.filter(offsets, lambda i: i.isNotNull())
        return let(
            offsets,
            lambda starts: F.transform(starts, lambda _, i: slice_run(starts, i)),
        )

    return let(items, split)
