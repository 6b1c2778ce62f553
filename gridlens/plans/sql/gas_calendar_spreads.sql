-- uses: gas_nearby_contracts
SELECT *, second_nearest - settlement_price AS nat_gas_basis,
       third_nearest - settlement_price AS nat_gas_basis_2
FROM gas_nearby_contracts
