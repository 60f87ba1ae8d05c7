"""The batch jobs, by stage. Each module has DataFrame functions and ready-made queries.

A query takes a session and the folder of the input tables. One that stores tables keeps them in ``warehouse``
and continues from them when it is run again; without a warehouse, it works in a fresh scratch folder. One that
reads landed files takes them from the folder ``landing``, or else from the ``landing_files`` table.
"""
