"""Frequent itemset mining over basket entries, which are distinct ``(basket_id, item)`` rows."""
