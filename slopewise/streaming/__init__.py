"""Training and monitoring on Structured Streaming.

Each function takes streaming DataFrames and a workspace, processes all available data, and stops. Calling it
again with the same workspace resumes where it left off, after either a clean stop or a crash. Rows may be out
of order or duplicated. Results always match processing the deduplicated rows in arrival order.
"""
