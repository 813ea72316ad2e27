import collections
import hashlib
import random

from metricguard.llm.conversation_tree import prefix_tree


def expected(conversations):
    """Nodes from lists of (role, text) turns by conversation, with one-word texts."""
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1].split()) if node else 0
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], hashlib.sha256(
        ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)).encode()).hexdigest()) for n, m in members.items()}


def check(spark, conversations):
    rows = [(c, i, role, text, "en") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_tree(turns, named).collect()]
    exp = expected(conversations)
    assert len(got) == len(exp) and set(got) == exp


def test_random_conversations(spark):
    # Made-up turns of few kinds, so that many conversations share beginnings.
    rng = random.Random(2)
    check(spark, {c: [("user", rng.choice(["a", "b c", ""])) for _ in range(rng.randrange(11))] for c in range(-20, 400)})


def test_a_long_conversation_and_many_copies(spark):
    turn = [("user", "hello there"), ("assistant", "hello")]
    long = [("user", str(i % 7)) for i in range(9000)]
    chats = {c: turn for c in range(5000, 14000)} | {3: turn + long, 4: turn + long[:8500] + [("user", "x")], 9: turn + long[:5], 1: []}
    rows = [(c, i, *t) for c, turns in chats.items() for i, t in enumerate(turns)]
    named = spark.createDataFrame([(1,), (3,), (None,)], "conv_id long")
    tree = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), named)
    nodes = {(r["conv_id"], r["depth"]): r for r in tree.collect()}
    assert len(nodes) == 1 + 2 + 9000 + 1
    assert (nodes[1, 0]["n_convs"], nodes[1, 0]["n_leaves"], nodes[1, 0]["n_children"]) == (len(chats), 2, 1)
    assert nodes[3, 2]["n_convs"] == len(chats) - 1 and nodes[3, 2]["parent_conv_id"] == 3
    assert nodes[3, 2]["ends_sha256"] == hashlib.sha256(",".join(map(str, range(5000, 14000))).encode()).hexdigest()
    assert nodes[4, 8503]["parent_conv_id"] == 3 and nodes[3, 8502]["n_children"] == 2
    assert nodes[3, 3]["saved_tokens"] == 2 * 5 + (8500 - 5)


def test_missing_values(spark):
    # Made-up turns: a missing number comes first, a missing text is an empty one.
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, 5, "user", "a"), (2, 9, "", ""), (None, 1, "user", "a")]
    tree = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r["conv_id"], r["depth"], r["n_convs"]) for r in tree.orderBy("depth").collect()] == [(1, 0, 2), (1, 1, 2), (1, 2, 2)]
    assert prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").limit(0)).count() == 0
