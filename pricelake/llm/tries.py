"""A radix trie over texts: paths of labelled edges with the smallest id at every text's end."""

from __future__ import annotations


class Node:
    """A place in the trie: the edge that leads to it, and what follows by first byte."""

    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes):
        self.label, self.children, self.least = label, {}, None


def _agreeing(text: bytes, at: int, label: bytes) -> int:
    """How many bytes of ``text`` from ``at`` on agree with the start of ``label``."""
    if text.startswith(label, at):
        return len(label)
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text[at + low : at + middle] == label[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Whole texts, each stored from where it leaves those inserted before; ``size`` counts these bytes."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def insert(self, text: bytes, key: int) -> Node:
        """The text's end, whose ``least`` is the smallest key inserted with this text."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size += len(child.label)
            same = _agreeing(text, at, child.label)
            if same < len(child.label):  # the edge is cut where the texts part
                upper = Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
            node, at = child, at + same
        node.least = key if node.least is None else min(node.least, key)
        return node
