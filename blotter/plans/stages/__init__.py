"""The yearly pipeline: prepare the facts, analyse them and present the results.

Stages exchange data through subdirectories of one output directory. They use the facts as reported,
including subtotals, duplicates and spelling variants. See ``blotter.plans.series`` for the
deduplicated totals.
"""
