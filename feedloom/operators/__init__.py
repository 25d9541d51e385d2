"""DataFrame transformations.

Two kinds of input are supported. *Tables* are ordinary typed DataFrames. *Records* are schemaless JSON
objects from any number of entities, stored in one DataFrame with the columns ``entity``, ``seq``,
``position`` and ``record`` (a VARIANT); ``(seq, position)`` defines their arrival order.
"""
