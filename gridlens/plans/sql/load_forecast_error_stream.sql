-- uses: load_forecast_error
SELECT * FROM load_forecast_error
