"""Alignment of two topic models by the comments that both assigned."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warnlens.sources.bundle import Bundle


def shared_counts(old: DataFrame, new: DataFrame) -> list[tuple[int, int, int]]:
    """(old topic, new topic, comments) for topics that share comments; one row per pair of topics."""
    pairs = old.select("comment_id", F.col("topic_id").alias("old")).join(
        new.select("comment_id", F.col("topic_id").alias("new")), "comment_id")
    return [tuple(r) for r in pairs.groupBy("old", "new").count().collect()]


def matched_topics(shared: list[tuple[int, int, int]]) -> dict[int, tuple[int, int]]:
    """New topic -> (old topic, shared comments): pairs are taken by falling count, then by their ids."""
    found: dict[int, tuple[int, int]] = {}
    taken = set()
    for old, new, count in sorted(shared, key=lambda r: (-r[2], r[0], r[1])):
        if old not in taken and new not in found:
            found[new] = (old, count)
            taken.add(old)
    return found


def aligned_topics(old: Bundle, new: Bundle, shared: list[tuple[int, int, int]]) -> list[tuple]:
    """(topic_id, stable_topic_id, matched, topic_label, old_topic_label, comments, shared_comments) for each new topic.

    A topic that continues none gets the next free number after the old bundle's.
    """
    found = matched_topics(shared)
    labels = dict(zip(old.topic_ids, old.labels, strict=True))
    comments = {topic: sum(n for _, w, n in shared if w == topic) for topic in new.topic_ids}
    free, rows = max(old.topic_ids, default=-1) + 1, []
    for topic, label in zip(new.topic_ids, new.labels, strict=True):
        before, count = found.get(topic, (None, 0))
        rows.append((topic, free if before is None else before, before is not None, label,
                     labels.get(before), comments[topic], count))
        free += before is None
    return rows


def renamed_bundle(bundle: Bundle, stable: dict[int, int]) -> Bundle:
    """The bundle with its topics under other ids, in their order."""
    order = sorted(range(len(bundle.topic_ids)), key=lambda i: stable[bundle.topic_ids[i]])
    lists = {name: [getattr(bundle, name)[i] for i in order] for name in ("labels", "keywords", "centroids", "train_sizes")}
    return replace(bundle, topic_ids=[stable[bundle.topic_ids[i]] for i in order], **lists)
