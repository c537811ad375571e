"""Jobs that write: loads, table layouts, count refreshes, merges and exports."""
