"""Training-data preparation: text quality, duplicates, licences, archives, packing.

Each module holds one operator over DataFrames; ``queries`` runs them on the
``documents``, ``pages`` and ``benchmark`` tables of an input folder.
"""
