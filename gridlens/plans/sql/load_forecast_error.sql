-- uses: load_actuals, load_forecasts
SELECT a.start_time,
  a.north AS north_actual, f.north AS north_forc, a.north - f.north AS north_diff,
  a.south AS south_actual, f.south AS south_forc, a.south - f.south AS south_diff,
  a.west AS west_actual, f.west AS west_forc, a.west - f.west AS west_diff,
  a.houston AS houston_actual, f.houston AS houston_forc, a.houston - f.houston AS houston_diff,
  a.wz_far_west AS far_west_actual, f.far_west AS far_west_forc,
  a.wz_far_west - f.far_west AS far_west_diff,
  a.total AS total_actual, f.system AS total_forc, a.total - f.system AS total_diff
FROM load_actuals a JOIN load_forecasts f ON a.start_time = f.start_time
