"""DataFrame-to-DataFrame transforms.

Two schemas are used throughout:

panel  ``state, date, division, index`` as published, including nulls and duplicates. Operators expect
       NaN to have been converted to null by ``panel.normalize_panel``.
cells  ``state, division, month, index_value``: one valid value per series and calendar month, from
       ``cells.aggregate_monthly_cells``. Series length is bounded by the number of months, so window
       functions over a series are safe however many duplicates the source contains.

``joins``, ``ordering`` and ``order_statistics`` provide skew-resistant building blocks that keep a hot
key from overloading a single task.
"""
