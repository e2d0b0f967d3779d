"""Operations for building training data from large text collections, on Spark.

Each module is one operation over a DataFrame of documents or web pages. ``queries`` applies
them, with production settings, to the tables of a data folder.
"""
