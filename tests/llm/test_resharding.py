from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F

from boardtrend.llm.resharding import cheapest_transfers, equal_capacities, reshard, with_slots


def test_transfers_move_the_fewest_bytes():
    for sizes in product([0, 3, 7, 10], repeat=3):
        for shards in (2, 3, 5):
            capacities = equal_capacities(sum(sizes), shards)
            flow = cheapest_transfers(list(sizes), capacities)
            given, taken = Counter(), Counter()
            for (old, new), amount in flow.items():
                given[old] += amount
                taken[new] += amount
            assert [given[i] for i in range(3)] == list(sizes) and [taken[j] for j in range(shards)] == capacities
            stay = sum(amount for (old, new), amount in flow.items() if old == new)
            assert stay == sum(map(min, sizes, [*capacities, 0]))


def test_every_document_lands_once(documents, odd_docs, no_docs, tmp_path):
    for name, docs in (("plain", documents), ("odd", odd_docs)):
        moved = with_slots(reshard(docs, F.pmod("doc_id", F.lit(3)), 5, f"{tmp_path}/{name}")).collect()
        assert Counter((r["doc_id"], r["text"]) for r in moved) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
        slots, sizes = defaultdict(list), Counter()
        for row in moved:
            assert row["size"] == len((row["text"] or "").encode()) + 16
            slots[row["shard"]].append(row["slot"])
            sizes[row["shard"]] += row["size"]
        assert all(sorted(own) == list(range(len(own))) for own in slots.values())
        assert max(sizes.values()) - min(sizes.values()) <= 4 * max(row["size"] for row in moved)
    assert reshard(no_docs, F.lit(0), 5, f"{tmp_path}/none").count() == 0
