"""Entry points for every job and report. Each takes a session and a folder of landed feeds and returns a DataFrame.

These are the quickest way to try the library and to see how its parts fit together. They all use
``base.RUN_SETTINGS``, and those that write tables do so in a fresh warehouse under the checkpoint
folder. Where plain SQL can express a query, ``sql/`` has a reference version, and the tests compare the results.
"""
