SELECT CAST(date AS TIMESTAMP) + to_hours(hour_ending - 1) AS start_time, hour_ending AS he,
  resource_mw_south + resource_mw_north + resource_mw_west + resource_mw_houston
    AS tot_resource_cap_out,
  renewable_mw_south + renewable_mw_north + renewable_mw_west + renewable_mw_houston
    AS tot_renew_resource_cap_out,
  new_equip_mw_south + new_equip_mw_north + new_equip_mw_west + new_equip_mw_houston
    AS tot_new_equip_resource_cap_out,
  resource_mw_houston AS resource_houston, resource_mw_north AS resource_north,
  resource_mw_south AS resource_south, resource_mw_west AS resource_west,
  renewable_mw_houston AS renewable_houston, renewable_mw_north AS renewable_north,
  renewable_mw_south AS renewable_south, renewable_mw_west AS renewable_west,
  new_equip_mw_houston AS new_equip_houston, new_equip_mw_north AS new_equip_north,
  new_equip_mw_south AS new_equip_south, new_equip_mw_west AS new_equip_west
FROM outages
