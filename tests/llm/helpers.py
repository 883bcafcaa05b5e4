"""Test helpers for synthetic text, brute-force connected components and query plan inspection."""

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def random_text(seed, num_words, vocabulary=5000):
    """Generate a line of random lowercase words. Different seeds produce unrelated lines."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeiolmnrst")
    return " ".join(
        "w" + str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_words(text, *positions, tag="x"):
    """Change the words at the given positions by appending ``tag``."""
    return " ".join(
        word + tag if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    component_by_node = {}
    for start in sorted(nodes):
        frontier = [] if start in component_by_node else [start]
        component_by_node.setdefault(start, start)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in nodes
                if other not in component_by_node and has_edge(node, other)
            ]
            component_by_node.update(dict.fromkeys(neighbors, start))
            frontier += neighbors
    return component_by_node


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))


def count_shuffled_rows(df):
    """Execute a DataFrame and count the records written by its shuffles."""

    def count_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())
