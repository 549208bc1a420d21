SELECT * FROM exported_unified
