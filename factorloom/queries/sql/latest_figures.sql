-- uses: snapshot_figures
SELECT * FROM snapshot_figures QUALIFY as_of = max(as_of) OVER ()
