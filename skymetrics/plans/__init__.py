"""Query jobs: each takes a session and the folder holding the tables and returns a DataFrame.

Jobs that write tables or topics take an optional ``out`` folder; by default
they write under a fresh folder inside the cluster's shared checkpoint
folder, and they return what they wrote, read back.
"""
