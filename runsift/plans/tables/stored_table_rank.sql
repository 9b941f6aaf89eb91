FROM {{run_file_rank}}
