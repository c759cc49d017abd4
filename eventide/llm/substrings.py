"""Removal of repeated byte strings with a sparse suffix array.

Sorting the suffix at every byte of a large corpus is out of reach, so suffixes
start at anchors: in every window of ``length`` bytes the 64-byte run with the
smallest hash. Equal windows have the same anchor, wherever they lie. Anchors
whose surroundings are equal too need no sorting. The others are sorted by
their suffixes in tasks of bounded size, by deep-shallow sorting: a multikey
quicksort over a few 8-byte letters, and a blind trie for suffixes that are
still equal there. From the common prefixes of neighbours, and the bytes
before the anchors, follows what each anchor has in common with another place.
A run with more surroundings than one task holds is first dealt into groups
that share more bytes, in the end whole windows, which need only be counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.shingles import BYTE_VALUES, INVERSE, PRIME, mixed, powers
from eventide.session import cut_lineage, ship_package

ANCHOR = 64
SHALLOW = 4  # 8-byte letters after the anchor that the quicksort looks at


def anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, their hashes, and hashes of all bytes that a
    window around the anchor can reach."""
    n = len(raw)
    if n < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * powers(PRIME, n), dtype=np.uint64)))
    scale = powers(INVERSE, n)
    runs = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * scale[:n - ANCHOR + 1])

    def slid(values: np.ndarray, width: int, pick) -> np.ndarray:
        """``pick`` over every window of ``width`` values, by doubling."""
        done = 1
        while done < width:
            step = min(done, width - done)
            values, done = pick(values[:-step], values[step:]), done + step
        return values

    width = length - ANCHOR + 1
    least = slid(runs, width, np.minimum)
    # A run is an anchor if it equals the minimum of some window that holds it.
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    at = np.flatnonzero(slid(padded, width, np.maximum) == runs)
    low, high = np.maximum(at - (length - ANCHOR), 0), np.minimum(at + length, n)
    around = mixed((sums[high] - sums[low]) * scale[low] + (high - low).astype(np.uint64))
    return at, runs[at].view(np.int64), around.view(np.int64)


def merged(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans given in ascending order."""
    if not len(begin):
        return begin, end
    apart = np.flatnonzero(begin[1:] > end[:-1])
    return begin[np.append(0, apart + 1)], end[np.append(apart, len(end) - 1)]


def trie_order(rows: list[int], texts: list[bytes]) -> list[int]:
    """``rows`` in the order of their texts (of equal length), by a blind trie.

    A node is [depth, children by byte]: only the branching byte is looked at
    on the way down, and one comparison with any leaf corrects the place."""
    def leaf_below(node):
        while isinstance(node[1], dict):
            node = next(iter(node[1].values()))
        return node

    root = [len(texts[rows[0]]), [rows[0]]]  # a leaf: all rows with this text
    for row in rows[1:]:
        text, node = texts[row], root
        while isinstance(node[1], dict) and text[node[0]] in node[1]:
            node = node[1][text[node[0]]]
        other = texts[leaf_below(node)[1][0]]
        differ = int.from_bytes(text, "big") ^ int.from_bytes(other, "big")
        depth = len(text) - (differ.bit_length() + 7) // 8
        parent, node = None, root
        while node[0] < depth:
            parent, node = node, node[1][text[node[0]]]
        if node[0] == depth and not differ:
            node[1].append(row)
        elif node[0] == depth:
            node[1][text[depth]] = [len(text), [row]]
        else:
            branch = [depth, {other[depth]: node, text[depth]: [len(text), [row]]}]
            if parent:
                parent[1][text[parent[0]]] = branch
            else:
                root = branch
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node[1], dict):
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order += node[1]
    return order


def deep_shallow(letters: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """The order of suffixes: by ``letters`` (columns of 8 bytes), then by their whole texts."""
    order: list[int] = []
    stack = [(np.arange(len(texts)), 0)]
    while stack:
        rows, depth = stack.pop()
        if len(rows) < 2:
            order += rows.tolist()
        elif depth == letters.shape[1]:
            order += trie_order(rows.tolist(), texts)
        else:
            letter = letters[rows, depth]
            pivot = letter[len(rows) // 2]
            stack += [(rows[letter > pivot], depth), (rows[letter == pivot], depth + 1), (rows[letter < pivot], depth)]
    return np.array(order, np.int64)


def common(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Equal leading bytes of each pair of rows, up to ``most``."""
    differ = np.concatenate((a != b, np.ones((len(a), 1), bool)), axis=1)
    return np.minimum(differ.argmax(axis=1), most)


def shared_spans(length: int):
    """For each anchor, the bytes around it that recur around another anchor of its task.

    Two orders are made per task: of the bytes from the anchor on, and of those
    before it, read backwards. In each, places with k bytes in common are
    neighbours, so for every offset of a window the places that agree on both
    sides follow from the common prefixes of neighbours, without comparing pairs."""
    reach = length - ANCHOR

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(right=rows["after"].str.len(), left=rows["before"].str.len()).sort_values("right", kind="stable")
        after = [b.ljust(length, b"\0") for b in rows["after"]]
        right = np.frombuffer(b"".join(after), np.uint8).reshape(-1, length)
        tail = np.ascontiguousarray(right[:, ANCHOR:ANCHOR + 8 * SHALLOW]).view(">u8").astype(np.uint64)
        order = deep_shallow(np.column_stack((rows["task"].to_numpy(np.int64).view(np.uint64), tail)), after)
        rows, right = rows.iloc[order], right[order]
        task, n_right, n_left = (rows[c].to_numpy(np.int64) for c in ("task", "right", "left"))
        backwards = [b[::-1] for b in rows["before"]]
        by_left = np.array(sorted(range(len(rows)), key=lambda i: (task[i], backwards[i])), np.int64)
        left = np.frombuffer(b"".join(backwards[i].ljust(reach, b"\0") for i in by_left), np.uint8).reshape(-1, reach)

        def neighbours_share(texts: np.ndarray, size: np.ndarray, task: np.ndarray) -> np.ndarray:
            """Bytes in common with the row before; -1 at the start of a task."""
            shared = np.where(task[1:] == task[:-1], common(texts[1:], texts[:-1], np.minimum(size[1:], size[:-1])), -1)
            return np.append(-1, shared)

        share_right = neighbours_share(right, n_right, task)
        share_left = neighbours_share(left, n_left[by_left], task[by_left])
        most_right = np.maximum(share_right, np.append(share_right[1:], -1))
        most_left = np.empty_like(most_right)
        most_left[by_left] = np.maximum(share_left, np.append(share_left[1:], -1))
        hopeful = most_right + most_left >= length

        least, last = rows["least"].to_numpy(np.int64), rows["most"].to_numpy(np.int64)
        first_hit, last_hit = np.full(len(rows), length), np.full(len(rows), -1)
        for step in range(int((last - least).max()) + 1):
            before = least + step  # the window starts so many bytes before the anchor
            i = np.flatnonzero(hopeful & (before <= last) & (most_left >= before) & (most_right >= length - before))
            if not len(i):
                continue
            same_right = np.cumsum(share_right < length - before)
            same_left = np.empty_like(same_right)
            same_left[by_left] = np.cumsum(share_left < before[by_left])
            key = same_right[i] * (len(rows) + 1) + same_left[i]
            by_key = np.argsort(key)
            twin = np.append(np.diff(key[by_key]) == 0, False)
            hit = i[by_key[twin | np.append(False, twin[:-1])]]
            first_hit[hit] = np.minimum(first_hit[hit], before[hit])
            last_hit[hit] = before[hit]
        hit = np.flatnonzero(last_hit >= 0)
        at = rows["at"].to_numpy(np.int64)[hit]
        return pd.DataFrame({"id": rows["id"].to_numpy()[hit], "begin": at - last_hit[hit], "end": at - first_hit[hit] + length})

    return compare


def narrowed(rows: DataFrame, width: int, length: int) -> DataFrame:
    """Places of groups that are too large for one task, in smaller groups.

    The offsets of a window around the anchor are dealt into ranges of
    ``width``. All windows of a range share some bytes; only places that agree
    on those can match there, so they form the new groups."""
    ranges = rows.withColumn("least", F.explode(F.sequence("least", "most", F.lit(width)))).withColumn(
        "most", F.least(F.col("least") + width - 1, "most"))
    in_text = (F.length("before") >= F.col("least")) & (F.length("after") >= length - F.col("most"))
    shared = F.substring(F.concat("before", "after"), F.length("before") - F.col("least") + 1,
                         length - F.col("most") + F.col("least"))
    keyed = cut_lineage(ranges.where(in_text).withColumn("task", F.xxhash64("task", "least", shared)).drop("kinds"), "window-ranges")
    again = keyed.groupBy("task").agg(F.count("*").alias("kinds")).where("kinds > 1")
    return keyed.join(again, "task")


def remove_repeats(docs: DataFrame, length: int = 200, task_rows: int = 5_000) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that occurs elsewhere.

    Texts are UTF-8 bytes (null: empty); strings never cross documents, and
    both places may lie in one document and overlap. Returns per row
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and the remaining bytes as ``kept``. Repeated rows repeat each other and
    lose everything once long enough. An empty table gives an empty result;
    only ``doc_id`` and ``text`` are read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("id"), "doc_id", "text")

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for row, text in zip(batch["id"], batch["text"]):
                raw = np.frombuffer((text or "").encode(), np.uint8)
                at, run, around = anchors(raw, length)
                if len(at):
                    low, high = np.maximum(at - (length - ANCHOR), 0), np.minimum(at + length, len(raw))
                    _, first, kind, count = np.unique(around, return_index=True, return_inverse=True, return_counts=True)
                    # Equal surroundings within a document: one stays, and run 0 marks what they cover.
                    # Anchors that all reach both ends of a short text surround themselves with one place.
                    again = (count[kind] > 1) & (high - low < len(raw))
                    begin, end = merged(low[again], high[again])
                    none = np.zeros(len(begin), np.int64)
                    parts.append((np.append(run[first], none), np.append(around[first], none), np.full(len(first) + len(none), row),
                                  np.append(at[first], begin), np.append((at - low)[first], none), np.append((high - at)[first], end - begin)))
            if parts:
                yield pd.DataFrame(dict(zip(("run", "around", "id", "at", "back", "ahead"), map(np.concatenate, zip(*parts)))))

    found = cut_lineage(texts.select("id", "text").mapInPandas(
        places, "run long, around long, id long, at int, back int, ahead int"), "anchors")
    begins, ends = (F.col("at") - F.col("back")).alias("begin"), (F.col("at") + F.col("ahead")).alias("end")
    often = found.where("run <> 0").groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    shared = cut_lineage(found.join(often, "run"), "shared-anchors")
    classes = shared.groupBy("run", "around").agg(F.count("*").alias("n"), F.min(F.struct("id", "at")).alias("first"))
    whole = shared.join(classes.where("n > 1").select("run", "around"), ["run", "around"]).select(
        "id", begins, ends)

    # One anchor of each class is compared with those of other classes.
    varied = classes.groupBy("run").agg(F.count("*").alias("kinds")).where("kinds > 1")
    to_sort = cut_lineage(classes.join(varied, "run").select("run", "kinds", "first.id", "first.at"), "anchors-to-sort")
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    begin = F.greatest(F.col("at") - (length - ANCHOR), F.lit(0))

    def surroundings(places: DataFrame) -> DataFrame:
        """The bytes before each anchor and from it on, and the range of offsets to look at."""
        per_text = places.groupBy("id").agg(F.collect_list(F.struct("run", "kinds", "at")).alias("wanted"))
        return texts.join(per_text, "id").select("id", F.inline("wanted"), data.alias("data")).select(
            "id", F.col("run").alias("task"), "kinds", "at", F.lit(0).alias("least"), F.lit(length - ANCHOR).alias("most"),
            F.substring("data", begin + 1, F.col("at") - begin).alias("before"),
            F.substring("data", F.col("at") + 1, F.lit(length)).alias("after"))

    def sorted_spans(rows: DataFrame, n: int) -> DataFrame:
        """Groups that fit are sorted, several to a task."""
        bucket = F.pmod(F.xxhash64("task"), F.lit(n // task_rows + 1))
        return rows.select(bucket.alias("bucket"), "task", "id", "at", "least", "most", "before", "after").groupBy(
            "bucket").applyInPandas(shared_spans(length), "id long, begin long, end long")

    fits, large = F.col("kinds") <= task_rows, F.col("kinds") > task_rows
    n_fit, n_large = to_sort.agg(F.count_if(fits), F.count_if(large)).first()
    partial = sorted_spans(surroundings(to_sort.where(fits)), n_fit)
    if n_large:
        ranges = cut_lineage(narrowed(surroundings(to_sort.where(large)), 12, length), "smaller-groups")
        partial = partial.union(sorted_spans(ranges.where(fits), ranges.where(fits).count()))
        # Down to single offsets, a group is one window that occurs in several places.
        window = narrowed(ranges.where(large), 1, length)
        partial = partial.union(window.select("id", (F.col("at") - F.col("least")).cast("long").alias("begin"),
                                              (F.col("at") - F.col("least") + length).cast("long").alias("end")))
    within = found.where("run = 0").select("id", begins, ends)
    spans = whole.union(partial).union(within).groupBy("id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, known in zip(batch["doc_id"], batch["text"], batch["spans"]):
                raw = np.frombuffer((text or "").encode(), np.uint8)
                edge = np.zeros(len(raw) + 1, np.int64)
                for span in known if known is not None else ():
                    edge[span["begin"]] += 1
                    edge[span["end"]] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((doc_id, len(raw), int(gone.sum()), runs, raw[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = dict(docs.dtypes)["doc_id"]
    return texts.join(spans, "id", "left").select("doc_id", "text", "spans").mapInPandas(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated 200-byte strings leaves of every document."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
