"""AVL tree with the insert and pop operations for best-fit packing. ``None`` is the empty tree."""

from typing import NamedTuple


class Node(NamedTuple):
    """An AVL node with a left (``smaller``) and a right (``larger``) subtree."""

    smaller: "Node | None"
    key: tuple
    larger: "Node | None"
    height: int


def _height(tree: Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: Node | None, key: tuple, right: Node | None) -> Node:
    return Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: Node | None, key: tuple, right: Node | None) -> Node:
    """Build a node, rotating if its subtree heights differ by two."""
    balance_factor = _height(right) - _height(left)
    if balance_factor < -1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        low = _make_node(outer, pivot, inner.smaller)
        high = _make_node(inner.larger, key, right)
        return _make_node(low, inner.key, high)
    if balance_factor > 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        low = _make_node(left, key, inner.smaller)
        high = _make_node(inner.larger, pivot, outer)
        return _make_node(low, inner.key, high)
    return _make_node(left, key, right)


def insert(tree: Node | None, key: tuple) -> Node:
    """Return a new tree with ``key`` inserted."""
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(insert(tree.smaller, key), tree.key, tree.larger)
    return _rebalance(tree.smaller, tree.key, insert(tree.larger, key))


def pop_ceiling(
    tree: Node | None, lower_bound: tuple
) -> tuple[Node | None, tuple | None]:
    """Remove the smallest key >= ``lower_bound``. Return the new tree and that key, if any."""
    if tree is None:
        return None, None
    if tree.key < lower_bound:
        right, ceiling_key = pop_ceiling(tree.larger, lower_bound)
        return _rebalance(tree.smaller, tree.key, right), ceiling_key
    left, ceiling_key = pop_ceiling(tree.smaller, lower_bound)
    if ceiling_key is not None:
        return _rebalance(left, tree.key, tree.larger), ceiling_key
    right, successor = pop_ceiling(tree.larger, tree.key)
    return (left if successor is None else _rebalance(left, successor, right)), tree.key
